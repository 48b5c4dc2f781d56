"""Finding long passages that several documents share, with a sparse suffix array.

A full suffix array has one entry per word. This one keeps a suffix only where
its first ``PREFIX`` words hash lower than at all neighbouring places, about one
in fourteen. Which places these are depends on the words alone, so every stretch
of ``SHARED`` words has one suffix that stands for it, the same in every document.

Suffixes are sorted by their first words and then by document, and each brings
the hashes of the stretches that it stands for. Equal suffixes become neighbours,
and within their run the first document with a stretch is its source, whatever
other documents with the same first words lie between. Sorting splits a run over
as many tasks as it needs; where one task's run goes on in the next, only the
first holders of each stretch in each task are compared afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.llm.repeats import cut_spans
from snapwright.llm.tables import parts_for, read_table, stored, text_volume
from snapwright.llm.tokens import binary_rows, ragged, text_slices
from snapwright.llm.words import gram_hashes, mix, words_of

#: Words that a passage must have to count as shared.
SHARED = 50
#: Words by which suffixes are sorted.
PREFIX = 25
#: Places in a passage of ``SHARED`` words, after the first, where a suffix's first words fit.
REACH = SHARED - PREFIX
#: Text whose suffixes one task sorts.
PART_BYTES = 16 << 20

SUFFIX = "prefix bigint, doc_id bigint, start int, stretches binary"
FOUND = "doc_id bigint, starts array<int>, length int, stretch bigint"


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch, "text"):
            words = words_of(texts.column("text"))
            hashes = gram_hashes(words.hashes, PREFIX)
            text = np.repeat(np.arange(texts.num_rows), words.counts())
            starts = len(hashes) - REACH
            if starts <= 0:
                continue
            best = hashes[:starts].copy()
            chosen = np.arange(starts)
            for i in range(1, REACH + 1):  # the least hash of each stretch of SHARED words, the first one on ties
                other = hashes[i : i + starts]
                lower = other < best
                best[lower], chosen[lower] = other[lower], np.flatnonzero(lower) + i
            whole = np.flatnonzero(text[:starts] == text[SHARED - 1 : SHARED - 1 + starts])
            if not len(whole):
                continue
            first = np.flatnonzero(np.append(True, np.diff(chosen[whole]) != 0))
            at = whole[first]
            stretches = mix(hashes[whole] + mix(hashes[whole + REACH]))
            yield pa.RecordBatch.from_pydict({
                "prefix": best[at].view(np.int64),
                "doc_id": texts.column("doc_id").to_numpy()[text[at]],
                "start": (at - words.bounds[text[at]]).astype(np.int32),
                "stretches": binary_rows(stretches, np.diff(np.append(first, len(whole)))),
            })


def _holders(docs: np.ndarray, starts: np.ndarray, stretches: np.ndarray) -> pa.RecordBatch:
    """A row for each stretch and document, with all places where it starts."""
    order = np.lexsort((docs, stretches))
    docs, starts, stretches = docs[order], starts[order], stretches[order]
    first = np.flatnonzero(np.append(True, (np.diff(docs) != 0) | (np.diff(stretches) != 0))[: len(docs)])
    return pa.RecordBatch.from_pydict({
        "doc_id": docs[first],
        "starts": pa.ListArray.from_arrays(np.append(first, len(docs)).astype(np.int32), starts.astype(np.int32)),
        "length": np.full(len(first), SHARED, np.int32),
        "stretch": stretches[first],
    })


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared passages within a sorted part. The first holders of each stretch
    in its first and its last run follow with the stretch's hash, for the
    comparison across parts."""
    opening, held = None, np.zeros((4, 0), np.int64)  # held: the first holders in the run that may go on
    for batch in batches:
        if not batch.num_rows:
            continue
        prefix = batch.column("prefix").to_numpy()
        opening = prefix[0] if opening is None else opening
        new = np.append(True, prefix[1:] != prefix[:-1])
        alone = new & np.append(new[1:], True)
        alone[[0, -1]] = False
        rows = batch.filter(pa.array(~alone))
        own = [np.frombuffer(x, np.int64) for x in rows.column("stretches").to_pylist()]
        counts = np.array([len(x) for x in own])
        columns = [np.repeat(rows.column(c).to_numpy().astype(np.int64), counts) for c in ("prefix", "doc_id", "start")]
        columns[2] += ragged(np.zeros(len(counts), np.int64), counts)
        n_held = held.shape[1]
        held = np.concatenate([held, [*columns, np.concatenate(own)]], axis=1)
        prefix, docs, starts, stretches = held
        order = np.argsort(stretches, kind="stable")  # documents stay in order
        groups = np.flatnonzero(np.append(True, np.diff(stretches[order]) != 0))
        source = np.empty_like(docs)
        source[order] = np.repeat(docs[order[groups]], np.diff(np.append(groups, len(order))))
        later = docs > source
        own_docs, own_starts = docs[later], starts[later]
        first = np.flatnonzero(np.append(True, (np.diff(own_docs) != 0) | (np.diff(own_starts) != 1))[: len(own_docs)])
        length = np.diff(np.append(first, len(own_docs))) + SHARED - 1
        yield pa.RecordBatch.from_pydict({
            "doc_id": own_docs[first],
            "starts": pa.ListArray.from_arrays(np.arange(len(first) + 1, dtype=np.int32), own_starts[first].astype(np.int32)),
            "length": length.astype(np.int32),
            "stretch": pa.nulls(len(first), pa.int64()),
        })
        edge = ~later & (prefix == opening)
        edge[:n_held] = False
        yield _holders(docs[edge], starts[edge], stretches[edge])
        held = held[:, ~later & (prefix == prefix[-1])]
    if held.shape[1] and held[0, 0] != opening:
        yield _holders(*held[1:])


def shared_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least 50 words in the texts of ``docs`` (``doc_id``,
    ``text``) that a text with a smaller id also holds: ``doc_id``, ``start``
    and ``length`` in words. Long passages come as overlapping stretches."""
    texts = docs.where(F.col("text").isNotNull() & F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    parts = parts_for(text_volume(texts), PART_BYTES)
    order = ["prefix", "doc_id", "start"]
    suffixes = texts.mapInArrow(_suffixes, SUFFIX).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    found = stored(suffixes.mapInArrow(_compare_runs, FOUND), "shared-passages")
    edges = found.where("stretch is not null")
    sources = edges.groupBy("stretch").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("source < last")
    spans = ["doc_id", F.explode("starts").alias("start"), "length"]
    across = edges.join(sources, "stretch").where("doc_id > source")
    return found.where("stretch is null").select(*spans).unionByName(across.select(*spans))


def remove_shared_passages(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Remove passages of at least 50 words from every text but the first that
    holds them.

    Returns the columns ``keep`` of ``docs`` (by default ``doc_id``) with
    ``n_words``, ``n_removed`` and the text ``kept``, its words joined by one
    space. Null, empty and short texts lose nothing. Repetition within a text,
    or within rows that repeat a ``doc_id``, is left alone. An empty table
    gives no rows; other columns are ignored.
    """
    return cut_spans(docs, shared_passages(docs), 1, keep or ["doc_id"])


def documents_without_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is passages of earlier ones, and a digest of the rest."""
    kept = remove_shared_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
