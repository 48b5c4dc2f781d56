"""Near-duplicate embeddings through short binary codes.

Iterative quantisation turns the principal axes of the vectors so that their
signs lose as little as possible and split the data evenly. Parts of the sign
bits are keys of hash tables: vectors that agree in all bits of one part meet
there and are compared by their original values. Part length grows with the
number of vectors, so buckets stay small, and tables are added, from further
rotations, until pairs exactly at the threshold meet with the wanted recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.llm.tables import read_table, stored
from snapwright.operators.graph import linked_components

THRESHOLD = 0.95
#: Share of the pairs exactly at the threshold that must meet in some table.
RECALL = 0.999
#: Rotations that are fitted, and all that are tried; the recall is met long before the last.
FITTED_ROTATIONS = 24
MAX_ROTATIONS = 400
#: Vectors to fit rotations on.
FIT_VECTORS = 10_000
#: Vectors that a bucket holds on average, about.
BUCKET = 64
#: Vectors in a block of comparisons; fuller buckets are split.
BLOCK = 2048


@dataclass
class HashTables:
    """Keys of vectors: for each rotation, the signs after it, in parts of
    ``bits``; the mean that belongs to it is taken off first."""

    means: list[np.ndarray]
    rotations: list[np.ndarray]
    bits: int
    tables: int

    def keys(self, unit: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(self.bits)
        found = []
        for mean, rotation in zip(self.means, self.rotations):
            signs = (unit - mean) @ rotation > 0
            for at in range(0, signs.shape[1] - self.bits + 1, self.bits):
                found.append(signs[:, at : at + self.bits] @ weights)
        return np.stack(found[: self.tables], axis=1).astype(np.int32)


def _rotation(centred: np.ndarray, rng: np.random.Generator, rounds: int = 30) -> np.ndarray:
    axes = np.linalg.svd(centred, full_matrices=False)[2].T if len(centred) >= centred.shape[1] else np.eye(centred.shape[1])
    projected = centred @ axes
    turn = np.linalg.qr(rng.standard_normal((axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
        turn = (u @ v).T
    return axes @ turn


def fit_tables(unit: np.ndarray, n_vectors: int, threshold: float = THRESHOLD, recall: float = RECALL) -> HashTables:
    """Tables for ``n_vectors`` vectors like the sample ``unit`` of unit vectors."""
    rng = np.random.default_rng(1)
    dims = unit.shape[1]
    bits = min(dims, 24, max(4, ceil(log2(max(2, n_vectors / BUCKET)))))
    mean = unit.mean(axis=0)
    probe = unit[rng.integers(0, len(unit), 2000)]
    away = rng.standard_normal(probe.shape)
    away -= (away * probe).sum(axis=1, keepdims=True) * probe
    length = np.linalg.norm(away, axis=1, keepdims=True)
    moved = threshold * probe + np.sqrt(1 - threshold**2) * away / np.where(length > 0, length, 1)
    tables = HashTables([], [], bits, 0)
    # Where the sample has little spread, fitted axes say nothing about its neighbours; later rotations are drawn.
    fitted = FITTED_ROTATIONS if np.abs(unit - mean).max() > 1e-9 else 0
    for number in range(MAX_ROTATIONS):
        if number < fitted:
            tables.means.append(mean)
            tables.rotations.append(_rotation(unit - mean, rng))
        else:
            tables.means.append(np.zeros(dims))
            tables.rotations.append(np.linalg.qr(rng.standard_normal((dims, dims)))[0])
        tables.tables = len(tables.rotations) * (dims // bits)
        met = np.cumsum(tables.keys(probe) == tables.keys(moved), axis=1).clip(max=1).mean(axis=0)
        if dims < 2 or met[-1] >= recall:
            tables.tables = int(np.argmax(met >= recall)) + 1 if dims > 1 else 1
            break
    return tables


def _unit(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of ``dims`` components in double precision, and which rows
    have one. Shorter vectors end in zeros."""
    rows = np.zeros((len(column), dims))
    for row, x in zip(rows, column):
        if x.is_valid:
            row[: len(x.values)] = x.values.to_numpy(zero_copy_only=False)
    norms = np.linalg.norm(rows, axis=1)
    good = np.isfinite(norms) & (norms > 0)
    return rows[good] / norms[good, None], good


def _keyed(tables: HashTables, dims: int):
    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, good = _unit(batch.column("embedding"), dims)
            if len(unit):
                keys = tables.keys(unit)
                ids = batch.column("vec_id").filter(pa.array(good))
                yield pa.RecordBatch.from_pydict({"vec_id": ids, "keys": [k.tobytes() for k in keys], "unit": [u.tobytes() for u in unit], "all_keys": pa.array(keys.tolist(), pa.list_(pa.int32()))})

    return key


def _compare(threshold: float):
    def compare(group: tuple, block: pd.DataFrame) -> pd.DataFrame:
        table, _, left, right = group
        ids, own = block.vec_id.to_numpy(), block.own_block.to_numpy()
        unit = np.stack([np.frombuffer(u) for u in block.unit])
        keys = np.stack([np.frombuffer(k, np.int32) for k in block["keys"]])
        a, b = np.flatnonzero(own == left), np.flatnonzero(own == right)
        near = unit[a] @ unit[b].T >= threshold
        if left == right:
            np.fill_diagonal(near, False)
        for earlier in range(table):  # a pair counts in the first table where it meets
            near &= keys[a, earlier][:, None] != keys[b, earlier][None]
        links = np.zeros(len(ids), np.int64)
        links[a] += near.sum(axis=1)
        if left != right:
            links[b] += near.sum(axis=0)
        root = ids.copy()
        while True:
            before = root.copy()
            for x, y, m in ((a, b, near), (b, a, near.T)):
                some = m.any(axis=1)
                least = np.where(m[some], root[y][None], np.iinfo(np.int64).max).min(axis=1)
                root[x[some]] = np.minimum(root[x[some]], least)
            if (before == root).all():
                break
        linked = links > 0
        return pd.DataFrame({"vec_id": ids[linked], "n_links": links[linked], "root": root[linked]})

    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Link the rows of ``vectors`` (``vec_id``, ``embedding``) whose cosine is
    at least ``threshold``, and group them.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (least id reachable) and ``kept``. Vectors that are null,
    empty, zero or hold null or non-finite values are linked with nothing;
    equal vectors are linked. Vectors shorter than the longest end in zeros.
    Rows that repeat a ``vec_id`` are vectors of their own whose links are added
    up. An empty table gives no rows; other columns are ignored.
    """
    given = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    n_vectors, dims = given.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    none = given.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    drawn = given.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * FIT_VECTORS / max(1, n_vectors))
    sample, _ = _unit(drawn.toArrow().column("embedding").combine_chunks(), dims)
    if not len(sample):
        sample, _ = _unit(given.where(F.size("embedding") > 0).limit(FIT_VECTORS).toArrow().column("embedding").combine_chunks(), dims)
    if not len(sample):
        return none
    tables = fit_tables(sample, n_vectors, threshold)
    keyed = stored(given.mapInArrow(_keyed(tables, dims), "vec_id bigint, keys binary, unit binary, all_keys array<int>"), "vector-keys")
    entries = keyed.select("vec_id", "keys", "unit", F.posexplode("all_keys").alias("table", "key"))
    full = keyed.select(F.posexplode("all_keys").alias("table", "key")).groupBy("table", "key").agg(F.count(F.lit(1)).alias("n"))
    n_blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    blocks = (
        entries.join(full.where("n > 1"), ["table", "key"])
        .withColumn("own_block", F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select("table", "key", F.least("own_block", "other").alias("left"), F.greatest("own_block", "other").alias("right"), "own_block", "vec_id", "keys", "unit")
    )
    linked = stored(blocks.groupBy("table", "key", "left", "right").applyInPandas(_compare(threshold), "vec_id bigint, n_links bigint, root bigint"), "vector-links")
    groups = linked_components(linked, "vec_id", "root").select(F.col("node").alias("vec_id"), "component")
    counts = linked.groupBy("vec_id").agg(F.sum("n_links").alias("n"))
    component = F.coalesce("component", "vec_id")
    return given.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
