"""Exact search for the vectors with the greatest inner products.

The index holds integer vectors in blocks. In each block, every place of the
vectors has posting segments: the rows that hold the same value there, which is
the segment's impact. A search adds up scores segment by segment, in descending
order of impact, for many queries at once. What is left of a row after an impact
is known, so its score has bounds: once few rows can still be among the best of
a query, the small impacts, which most postings have, are left out. The rows that
can be members are then scored from their whole vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapwright.llm.tables import parts_for, read_table, stored

#: Rows in a block of the index, and queries that search a block at once.
BLOCK = 8192
BATCH = 512
#: Parts of the postings after which the bounds are looked at.
CHECKS = (0.75, 0.85)

INDEX = "block int, n_rows int, ids binary, vectors binary, postings binary, places binary, impacts binary, ends binary"
FOUND = "query_id bigint, vec_id bigint, score bigint"


def whole_vectors(embedding: str, scale: int) -> Column:
    """``floor(scale * x)`` of every component, in double precision; null for
    vectors that are null or hold null or non-finite components."""
    x = F.col(embedding).cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(x, lambda v: F.floor(v * scale).cast("bigint")))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    lengths = np.array([len(v) for v in vectors])
    out = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.concatenate([*vectors, np.zeros(0, np.int64)])
    return out


def _index_block(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("vec_id")
    vectors = _matrix(rows.vector)
    postings, places, impacts, lengths = [], [], [], []
    for place, values in enumerate(vectors.T):
        order = np.argsort(values, kind="stable")
        starts = np.flatnonzero(np.diff(values[order], prepend=values[order[0]] - 1))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(order)]):
            if values[order[start]]:
                postings.append(order[start:end])
                places.append(place)
                impacts.append(values[order[start]])
                lengths.append(end - start)
    by_impact = np.argsort(-np.abs(np.array(impacts, np.int64)), kind="stable")
    segments = np.concatenate([*[postings[i] for i in by_impact], np.zeros(0, np.int64)]).astype(np.int32)
    columns = (rows.vec_id.to_numpy(np.int64), vectors, segments, np.array(places, np.int32)[by_impact], np.array(impacts, np.int64)[by_impact])
    ends = np.cumsum(np.array(lengths, np.int64)[by_impact])
    return pd.DataFrame([(rows.block.iloc[0], len(rows), *(c.tobytes() for c in (*columns, ends)))], columns=[c.split()[0] for c in INDEX.split(", ")])


def build_index(vectors: DataFrame) -> DataFrame:
    """An index of ``vectors`` (``vec_id``, ``vector`` of whole numbers): one
    row per block, which can be written and searched again. Null vectors are
    left out; missing components at the end of shorter vectors count as 0."""
    given = vectors.where(F.col("vector").isNotNull()).select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector")
    blocks = parts_for(given.count(), BLOCK)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    return given.select("vec_id", "vector", block).groupBy("block").applyInPandas(_index_block, INDEX)


def _members(scores: np.ndarray, room: np.ndarray, k: int) -> np.ndarray:
    """Which rows (of each query) can be among the ``k`` best, if a score can
    still go up or down by ``room``."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, bool)
    sure = np.partition(scores - room, -k, axis=1)[:, -k]
    return scores + room >= sure[:, None]


def _score(vectors: np.ndarray, queries: np.ndarray, segments: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores of all rows for each query, and which of them are exact; the
    others are proved to be beyond the ``k`` best."""
    postings, places, impacts, ends = segments
    sizes, lengths = (np.sqrt((m.astype(float) ** 2).sum(axis=1)) for m in (vectors, queries))
    greatest = sizes.max(initial=0) * lengths.max(initial=0)  # of any sum of some products
    kind = next(t for t in (np.int16, np.int32, np.int64) if greatest < np.iinfo(t).max or t is np.int64)
    weights = np.ascontiguousarray(queries.T).astype(kind)
    scores = np.zeros((len(vectors), len(queries)), kind)
    last = np.flatnonzero(np.diff(np.abs(impacts), append=0))  # the last segment of each impact
    checks = set(last[np.searchsorted(ends[last], [c * vectors.size for c in CHECKS]).clip(max=len(last) - 1)].tolist()) if len(last) else set()
    start = 0
    for i, (place, impact, end) in enumerate(zip(places.tolist(), impacts.tolist(), ends.tolist())):
        scores[postings[start:end]] += kind(impact) * weights[place]
        start = end
        if i in checks and end < len(postings):
            left = np.sqrt((np.where(np.abs(vectors) < abs(impact), vectors, 0).astype(float) ** 2).sum(axis=1))
            found = np.ascontiguousarray(scores.T).astype(np.float64)
            possible = _members(found, lengths[:, None] * left * (1 + 1e-9) + 1e-6, k)
            if possible.mean() < (len(postings) - end) / vectors.size / 2:
                query, row = np.nonzero(possible)
                exact = np.zeros(possible.shape, np.int64)
                for at in range(0, len(query), 1 << 18):
                    q, r = query[at : at + (1 << 18)], row[at : at + (1 << 18)]
                    exact[q, r] = np.einsum("ij,ij->i", queries[q], vectors[r])
                return exact, possible
    return scores.T.astype(np.int64), np.ones(scores.T.shape, bool)


def _search_block(k: int):
    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        for block in index.itertuples():
            ids = np.frombuffer(block.ids, np.int64)
            vectors = np.frombuffer(block.vectors, np.int64).reshape(block.n_rows, -1)
            segments = [np.frombuffer(b, t) for b, t in ((block.postings, np.int32), (block.places, np.int32), (block.impacts, np.int64), (block.ends, np.int64))]
            for at in range(0, len(queries), BATCH):
                batch = queries.iloc[at : at + BATCH]
                own = batch.query_id.to_numpy(np.int64)
                given = _matrix(batch.vector)
                asked = np.zeros((len(given), vectors.shape[1]), np.int64)
                width = min(given.shape[1], vectors.shape[1])
                asked[:, :width] = given[:, :width]
                # One more than k, since the query's own row may be among them.
                scores, exact = _score(vectors, asked, segments, k + 1)
                exact &= ids != own[:, None]
                # Rows are in order of id, so this orders equal scores by id.
                order = np.where(exact, scores * len(ids) + np.arange(len(ids))[::-1], -(1 << 62))
                best = np.argpartition(-order, k - 1, axis=1)[:, :k] if len(ids) > k else np.broadcast_to(np.arange(len(ids)), order.shape)
                query, place = np.nonzero(np.take_along_axis(exact, best, 1))
                row = best[query, place]
                found.append(pd.DataFrame({"query_id": own[query], "vec_id": ids[row], "score": scores[query, row]}))
        return pd.concat(found) if found else pd.DataFrame({c.split()[0]: np.zeros(0, np.int64) for c in FOUND.split(", ")})

    return search


def greatest_inner_products(queries: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``index`` with the greatest inner product with each of
    ``queries`` (``query_id``, ``vector``), without the row whose id is the
    query's: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Equal
    scores come by ascending id; fewer rows give fewer results.

    Null vectors take no part. Scores must fit 48 bits. Ids are meant to be
    unique: a repeated one is found once for each row, a repeated query gives
    its results together. An empty side gives no rows; other columns are ignored.
    """
    asked = queries.where(F.col("vector").isNotNull()).select(F.col("query_id").cast("bigint").alias("query_id"), "vector")
    groups = parts_for(asked.count(), 4 * BATCH)
    blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    # Every block meets every group of queries, each pair in a task of its own.
    left = index.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    right = asked.withColumn("asked", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    found = left.groupBy("block", "asked").cogroup(right.groupBy("block", "asked")).applyInPandas(_search_block(k), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, scale: int = 64, every: int = 20, k: int = 20) -> DataFrame:
    """For every ``every``-th embedding, the ``k`` others with the greatest
    inner product, on components scaled to whole numbers."""
    vectors = stored(read_table(spark, tables_dir, "embeddings").select("vec_id", whole_vectors("embedding", scale).alias("vector")), "whole-vectors")
    index = stored(build_index(vectors), "vector-index")
    queries = vectors.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "vector")
    return greatest_inner_products(queries, index, k)
