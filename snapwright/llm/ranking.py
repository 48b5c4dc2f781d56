"""Ranked lexical search: the best texts for each query by weighted terms.

Texts are dealt into shards. A shard keeps, for each term, the list of its texts
by descending impact, and for each text the places it has in those lists. A
search reads its terms' lists from the top. Each text found is looked up in all
lists at once, which gives its whole score and marks its places as seen. Up to a
list's best position all places are seen, so no other text can exceed the sum of
the impacts there. The search ends when that sum is below the last of its best
texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapwright.llm.tables import parts_for, read_table, stored, text_volume
from snapwright.llm.tokens import binary_rows, ragged, text_slices
from snapwright.llm.words import hash_runs, text_bytes

#: Text in a shard, and text of the queries that search a shard in one task.
SHARD_BYTES = 8 << 20
QUERY_BYTES = 1 << 20
#: Slots of the filter that drops terms no query has; its size is fixed.
FILTER_SLOTS = 1 << 24
#: Slots in one piece of a bitmap.
PIECE_SLOTS = 1 << 15

COUNTED = "id bigint, n_terms bigint, terms binary, counts binary"
FOUND = "item_id bigint, doc_id bigint, score bigint"


def term_counts(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of terms of each text; then its distinct terms as 64-bit
    hashes with their counts, one text after the other, and how many each has.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII; A-Z count as a-z. ``wanted`` keeps the terms whose slot is set."""
    raw, offsets = text_bytes(texts)
    raw = np.where((raw >= 65) & (raw <= 90), raw | 32, raw)
    solid = (raw >= 128) | ((raw >= 97) & (raw <= 122)) | ((raw >= 48) & (raw <= 57))
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    near = np.concatenate([[False], solid, [False]])
    starts = np.flatnonzero(solid & (~near[:-2] | edge[:-1]))
    ends = np.flatnonzero(solid & (~near[2:] | edge[1:])) + 1
    n_terms = np.diff(np.searchsorted(starts, offsets))
    terms, owner = hash_runs(raw, starts, ends), np.repeat(np.arange(len(n_terms)), n_terms)
    if wanted is not None:
        some = wanted[terms % np.uint64(len(wanted))]
        terms, owner = terms[some], owner[some]
    order = np.lexsort((terms, owner))
    terms, owner = terms[order], owner[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return n_terms, terms[first], np.diff(np.append(first, len(terms))), np.bincount(owner[first], minlength=len(n_terms))


def _count(key: str, wanted: np.ndarray | None):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                n_terms, terms, counts, distinct = term_counts(part.column("text"), wanted)
                columns = [part.column(key), pa.array(n_terms, pa.int64()), binary_rows(terms, distinct), binary_rows(counts.astype(np.uint32), distinct)]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in COUNTED.split(", ")])

    return count


def counted_terms(texts: DataFrame, key: str, wanted: np.ndarray | None = None) -> DataFrame:
    """Terms and counts of each text: ``id`` (from ``key``), ``n_terms``, and
    the distinct ``terms`` and their ``counts`` in binary."""
    return texts.select(F.col(key).cast("bigint").alias(key), "text").mapInArrow(_count(key, wanted), COUNTED)


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, n = np.unique(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int64), return_counts=True)
        yield pa.RecordBatch.from_pydict({"term": terms, "n": n})


def _slots(terms: DataFrame) -> np.ndarray:
    """Which slots of the filter ``terms`` fall into, from bitmaps that Spark makes."""
    slot = F.expr(f"(term % {FILTER_SLOTS} + {FILTER_SLOTS}) % {FILTER_SLOTS}")
    pieces = terms.select(slot.alias("slot")).groupBy((F.col("slot") / PIECE_SLOTS).cast("int").alias("piece")).agg(
        F.bitmap_construct_agg(F.col("slot") % PIECE_SLOTS).alias("bits")
    )
    wanted = np.zeros(FILTER_SLOTS, bool)
    for row in pieces.collect():
        wanted[row.piece * PIECE_SLOTS :][:PIECE_SLOTS] = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
    return wanted


class ImpactLists:
    """Lists of texts by descending impact for each term of a shard, and the
    places of each text in them. Texts come by ascending id."""

    def __init__(self, norms: np.ndarray, terms: np.ndarray, counts: np.ndarray, distinct: np.ndarray):
        owner = np.repeat(np.arange(len(norms)), distinct)
        counts = counts.astype(np.int64)
        self.impacts = 1_000_000_000 * counts // (1000 * counts + 12 * norms[owner])
        self.terms, self.term = np.unique(terms, return_inverse=True)
        order = np.lexsort((-self.impacts, self.term))
        self.texts, self.sorted_impacts = owner[order], np.append(self.impacts[order], 0)
        self.bounds = np.searchsorted(self.term[order], np.arange(len(self.terms) + 1))
        self.places = np.empty(len(order), np.int64)
        self.places[order] = np.arange(len(order))
        self.starts, self.lengths = np.cumsum(distinct) - distinct, distinct

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, step: int = 16) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` texts with the greatest sums of weight times impact, and
        the sums. Equal ones come by place; sums of 0 don't count."""
        at = np.searchsorted(self.terms, terms).clip(max=max(0, len(self.terms) - 1))
        known = (self.terms[at] == terms) & (weights > 0) if len(self.terms) else np.zeros(len(terms), bool)
        at, weights = at[known], weights[known]
        weight = np.zeros(len(self.terms), np.int64)
        weight[at] = weights
        best, ends = self.bounds[at], self.bounds[at + 1]  # the first place of each list not seen yet
        seen, scored = np.zeros(len(self.texts) + 1, bool), np.zeros(len(self.starts), bool)
        n, top = len(self.starts), np.zeros(0, np.int64)
        while (best < ends).any():
            texts = np.unique(self.texts[ragged(best, np.minimum(step, ends - best))])
            texts = texts[~scored[texts]]
            scored[texts] = True
            entries = ragged(self.starts[texts], self.lengths[texts])
            seen[self.places[entries]] = True
            sums = np.add.reduceat(weight[self.term[entries]] * self.impacts[entries], np.cumsum(self.lengths[texts]) - self.lengths[texts])
            top = np.sort(np.concatenate([top, sums * n + (n - 1 - texts)]))[-k:]
            moving = np.flatnonzero(best < ends)
            while len(moving):
                window = best[moving][:, None] + np.arange(step)
                unseen = (window >= ends[moving][:, None]) | ~seen[np.minimum(window, len(self.texts))]
                best[moving] += np.where(unseen.any(axis=1), unseen.argmax(axis=1), step)
                moving = moving[~unseen.any(axis=1)]
            bound = (weights * np.where(best < ends, self.sorted_impacts[best], 0)).sum()
            if len(top) == k and bound < top[0] // n:
                break
            step *= 2
        top = top[::-1][top[::-1] >= n]
        return n - 1 - top % n, top // n


def _search(k: int, n_texts: int, all_terms: int):
    def search(docs: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values("id")
        sizes = docs.n_terms.to_numpy(np.int64)
        norms = 75 + np.array([25 * n * n_texts // all_terms for n in sizes.tolist()], np.int64)
        terms, counts = (np.frombuffer(b"".join(docs[c]), t) for c, t in (("terms", np.int64), ("counts", np.uint32)))
        lists = ImpactLists(norms, terms, counts, docs.counts.map(len).to_numpy(np.int64) // 4)
        found = []
        for item in items.itertuples():
            texts, scores = lists.best(np.array(item.terms, np.int64), np.array(item.weights, np.int64), k)
            found.append(pd.DataFrame({"item_id": np.full(len(texts), item.id), "doc_id": docs.id.to_numpy()[texts], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({c.split()[0]: np.zeros(0, np.int64) for c in FOUND.split(", ")})

    return search


def rank_texts(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` texts of ``docs`` (``doc_id``, ``text``) that fit each of
    ``items`` (``item_id``, ``text``) best: ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``, which is above 0. Equal scores come by ascending
    ``doc_id``.

    A term's weight falls with the number of texts that hold it, and its impact
    on a text rises with its count there and falls with the text's length; both
    are whole numbers, so scores are the same on every machine. A null text has
    no terms. Rows that repeat an ``item_id`` are one item with all their terms;
    rows that repeat a ``doc_id`` are texts of their own. Rows without an id are
    left out of the results. An empty table gives no rows; other columns are
    ignored.
    """
    asked = stored(counted_terms(items.where(F.col("item_id").isNotNull()), "item_id"), "ranking-items")
    unpacked = stored(asked.mapInArrow(_unpack, "id bigint, term bigint, n bigint").groupBy("id", "term").agg(F.sum("n").alias("n")), "ranking-item-terms")
    counted = stored(counted_terms(docs, "doc_id", _slots(unpacked)), "ranking-terms")
    n_texts, all_terms = counted.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_texts + 2) / (2 * F.col("holders") + 1)))
    holders = counted.where(F.length("terms") > 0).mapInArrow(_holders, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("holders"))
    weighted = unpacked.join(holders, "term").withColumn("weight", F.col("n") * weight).groupBy("id").agg(
        F.collect_list(F.struct("term", "weight")).alias("all")
    )
    queries = weighted.select("id", F.col("all.term").alias("terms"), F.col("all.weight").alias("weights"))
    shards, groups = parts_for(text_volume(docs), SHARD_BYTES), parts_for(text_volume(items), QUERY_BYTES)
    # Every shard meets every group of items, each pair in a task of its own.
    left = (
        counted.where(F.col("id").isNotNull() & (F.length("terms") > 0))
        .withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
        .withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    )
    right = queries.withColumn("asked", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    )
    found = left.groupBy("shard", "asked").cogroup(right.groupBy("shard", "asked")).applyInPandas(_search(k, n_texts, all_terms), FOUND)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, counts = (np.frombuffer(b"".join(batch.column(c).to_pylist()), t) for c, t in (("terms", np.int64), ("counts", np.uint32)))
        owner = np.repeat(batch.column("id").to_numpy(), [len(t) // 8 for t in batch.column("terms").to_pylist()])
        yield pa.RecordBatch.from_pydict({"id": owner, "term": terms, "n": counts.astype(np.int64)})


def ranked_documents(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The documents closest to each benchmark item."""
    return rank_texts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k)
