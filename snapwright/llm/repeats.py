"""Removing word sequences that an earlier document already holds.

Every window of 13 words is an edge of a de Bruijn graph, from its first twelve
words to its last twelve. Windows that follow each other and share their least
five-word gram form one path and travel together: a path is stored as its
document, its place and the hashes of its edges. Paths are dealt out by that
gram, so equal edges always meet, whatever surrounds them. A phrase that a great
many texts use would bring all windows around it to one task: the windows are
counted first, and those around such grams are dealt out by their own hash.

Where they meet, edges that start in a document with a smaller id are found, and
unbroken stretches of them become compact paths again, with the coordinates they
have in their document. Joined back to the documents, these say which words go.

Edges seen twice within one batch of documents are settled in the batch: only
the one with the least id travels on. A passage that a great many documents
share therefore reaches its task about once per batch, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.llm.tables import parts_for, read_table, text_volume
from snapwright.llm.tokens import ragged, text_slices
from snapwright.llm.words import Words, gram_hashes, join_words, words_of

#: Words in a window.
WINDOW = 13
#: Words in the gram by which windows are dealt out.
GRAM = 5
#: Text whose windows one task handles at a time.
PART_BYTES = 8 << 20
#: Text in a batch whose own repeats are settled at once.
BATCH_BYTES = 4 << 20
#: Groups of grams that are counted for each part, and at most in all.
GROUPS_PER_PART, MAX_GROUPS = 8, 1 << 18

PATHS = "part int, docs binary, starts binary, lengths binary, settled binary, edges binary"
SPANS = "doc_id bigint, start int, length int"


def _runs(*columns: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches in which all ``columns`` stay the
    same and ``position`` goes up by one."""
    new = np.ones(len(position), bool)
    new[1:] = np.diff(position) != 1
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(new)
    return starts, np.diff(np.append(starts, len(position)))


def _repeated(edges: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each edge also starts in a document with a smaller id."""
    order = np.lexsort((docs, edges))
    edges, docs = edges[order], docs[order]
    starts = np.flatnonzero(np.append(True, edges[1:] != edges[:-1])[: len(edges)])
    out = np.zeros(len(edges), bool)
    out[order] = docs > np.repeat(docs[starts], np.diff(np.append(starts, len(edges))))
    return out


def _least_grams(words: Words, window: int) -> np.ndarray:
    """For the window at each word, the least hash of its grams."""
    grams = gram_hashes(words.hashes, GRAM)
    least = grams[: len(grams) - window + GRAM].copy()
    for i in range(1, window - GRAM + 1):
        np.minimum(least, grams[i : i + len(least)], out=least)
    return least


def _group_sizes(groups: int, window: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(groups, np.int64)
        for batch in batches:
            for texts in text_slices(batch, "text", BATCH_BYTES):
                words = words_of(texts.column("text"))
                at = ragged(words.bounds[:-1], np.maximum(words.counts() - window + 1, 0))
                if len(at):
                    sizes += np.bincount((_least_grams(words, window)[at] % np.uint64(groups)).astype(np.int64), minlength=groups)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict({"gram_group": used, "n": sizes[used]})

    return count


def crowded_groups(texts: DataFrame, parts: int, window: int) -> np.ndarray:
    """Which groups of grams (by hash) hold more windows than an even part
    would, counted over all texts. At most one group in ``GROUPS_PER_PART`` can."""
    groups = min(parts * GROUPS_PER_PART, MAX_GROUPS)
    counted = texts.select("text").mapInArrow(_group_sizes(groups, window), "gram_group bigint, n bigint")
    sizes = counted.groupBy("gram_group").agg(F.sum("n").alias("n")).toArrow()  # no more rows than groups
    n = sizes.column("n").to_numpy()
    crowded = np.zeros(groups, bool)
    crowded[sizes.column("gram_group").to_numpy()[n > n.sum() * GROUPS_PER_PART / groups]] = True
    return crowded


def _paths(parts: int, window: int, crowded: np.ndarray):
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch, "text", BATCH_BYTES):
                words = words_of(texts.column("text"))
                windows = np.maximum(words.counts() - window + 1, 0)
                at = ragged(words.bounds[:-1], windows)
                if not len(at):
                    continue
                edges = gram_hashes(words.hashes, window)[at]
                least = _least_grams(words, window)[at]
                alone = crowded[(least % np.uint64(len(crowded))).astype(np.int64)]
                part = (np.where(alone, edges, least) % np.uint64(parts)).astype(np.int32)
                docs = np.repeat(texts.column("doc_id").to_numpy(), windows)
                position = (at - np.repeat(words.bounds[:-1], windows)).astype(np.int32)
                settled = _repeated(edges, docs)
                part[settled] = docs[0] % parts  # they meet no other edge, so they stay in long paths
                starts, lengths = _runs(docs, part, settled, position=position)
                order = np.argsort(part[starts], kind="stable")
                starts, lengths = starts[order], lengths[order]
                bounds = np.searchsorted(part[starts], np.arange(parts + 1))
                rows = []
                for p in np.flatnonzero(np.diff(bounds)):
                    s, n = starts[bounds[p] : bounds[p + 1]], lengths[bounds[p] : bounds[p + 1]]
                    travels = ~settled[s]
                    columns = (np.diff(docs[s], prepend=0), position[s], n.astype(np.int32), settled[s], edges[ragged(s[travels], n[travels])])
                    rows.append((int(p), *(c.tobytes() for c in columns)))
                names = [c.split()[0] for c in PATHS.split(", ")]
                types = [pa.int32(), *[pa.binary()] * 5]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    return walk


def _spans(paths: pd.DataFrame) -> pd.DataFrame:
    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(paths[name]), kind)

    docs = np.concatenate([np.cumsum(np.frombuffer(d, np.int64)) for d in paths.docs])
    starts, lengths, settled = column("starts", np.int32), column("lengths", np.int32), column("settled", bool)
    open_docs, open_starts, open_lengths = docs[~settled], starts[~settled], lengths[~settled]
    repeated = _repeated(column("edges", np.uint64), np.repeat(open_docs, open_lengths))
    owner, position = np.repeat(open_docs, open_lengths)[repeated], ragged(open_starts.astype(np.int64), open_lengths)[repeated]
    first, n = _runs(owner, position=position)
    return pd.DataFrame({
        "doc_id": np.concatenate([docs[settled], owner[first]]),
        "start": np.concatenate([starts[settled], position[first]]).astype(np.int32),
        "length": np.concatenate([lengths[settled], n]).astype(np.int32),
    })


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Stretches of windows of ``window`` words that also start in a document
    with a smaller id: ``doc_id``, ``start`` (word of the first window) and
    ``length`` (in windows)."""
    texts = docs.where(F.col("text").isNotNull() & F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    parts = parts_for(text_volume(texts), PART_BYTES)
    crowded = crowded_groups(texts, parts, window)
    return texts.mapInArrow(_paths(parts, window, crowded), PATHS).groupBy("part").applyInPandas(_spans, SPANS)


def _cut(columns: list[str], window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch, "text"):
                words = words_of(texts.column("text"))
                change = np.zeros(len(words.hashes) + 1, np.int64)
                for first, last, spans in zip(words.bounds.tolist(), words.bounds[1:].tolist(), texts.column("spans").to_pylist()):
                    for span in spans or ():
                        change[first + span["start"]] += 1
                        change[min(last, first + span["start"] + span["length"] + window - 1)] -= 1
                gone = np.cumsum(change[:-1]) > 0
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.bounds])
                given = {c: texts.column(c) for c in columns}
                yield pa.RecordBatch.from_pydict(given | {"n_words": words.counts(), "n_removed": removed, "kept": join_words(words, ~gone).cast(pa.string())})

    return cut


def cut_spans(docs: DataFrame, spans: DataFrame, window: int, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``n_words``, ``n_removed`` and the
    text ``kept`` when the words of all windows in ``spans`` are removed; kept
    words are joined by one space."""
    own = spans.groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    given = docs.select(*dict.fromkeys([*keep, "text"]))
    kinds = dict(given.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in keep) + ", n_words bigint, n_removed bigint, kept string"
    return given.join(own, given.doc_id == own.of_doc, "left").drop("of_doc").mapInArrow(_cut(keep, window), schema)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove from each text of ``docs`` (``doc_id``, ``text``) all words
    covered by a window of ``window`` words that also starts in a text with a
    smaller id. Windows are judged on the texts as given.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``. Null and empty
    texts have no words. Rows that repeat a ``doc_id`` count as one document.
    An empty table gives no rows; other columns are ignored.
    """
    return cut_spans(docs.select("doc_id", "text"), repeated_windows(docs, window), window, ["doc_id"])


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
