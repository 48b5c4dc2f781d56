"""Near-duplicate texts by bottom-k sketches.

A text's sketch is the ``SKETCH`` least hashes of its word shingles under one
hash function. The least hashes of two texts together are a fair sample of the
union of their shingles, so the share of them found in both sketches estimates
the Jaccard similarity.

Candidates come from inverted lists: texts that retained the same value. A pair
at the threshold shares at least ``shared_at_least`` values (but for one pair in
ten million), so each text enters only its rarest values, one more than it can
miss. Values of passages that many texts quote come last in that order and seldom
enter, which keeps the lists short.

In every list all texts are compared with its first. Texts that are copies of
one another are linked by that, however many they are. Where a list then still
holds texts of different groups, those are compared in blocks, first by their
sketches. A block returns only the links that join groups, so its result is never
larger than the block. Every link is confirmed on the full shingle sets, held as
hashes of four to eight bytes: the larger a set, the longer its hashes, so that
two sets of any size agree by chance in one value in a thousand comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import ceil, comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.llm.shingles import shingle_sets
from snapwright.llm.tables import read_table, stored
from snapwright.llm.tokens import binary_rows, ragged, text_slices
from snapwright.llm.words import mix
from snapwright.operators.graph import linked_components

#: Values in a sketch.
SKETCH = 64
#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Chance that the sketches of a pair at the threshold share too few values.
MISS = 1e-7
#: Hash bins in which values are counted to order them by how common they are.
BINS = 1 << 16
#: Shingles up to which a set is held as four-byte hashes. Sixteen times as many
#: need one byte more.
SHORT_SET = 2048
#: Parts into which the copies of one text are dealt.
COPY_PARTS = 64
#: Texts in a block of comparisons.
BLOCK = 1024
#: Values for which shared holders are counted in one matrix product.
COLUMNS = 4096


@cache
def shared_at_least(n_shingles: int, percent: int = PERCENT) -> int:
    """Values that the sketch of a text with ``n_shingles`` shares with that of
    any text at the threshold. Exact while both sketches hold whole sets."""
    share = percent / 100
    if n_shingles <= share * SKETCH:
        return max(1, ceil(n_shingles * percent / 100))
    below, k = 0.0, 0
    while below + (term := comb(SKETCH, k) * share**k * (1 - share) ** (SKETCH - k)) < MISS:
        below, k = below + term, k + 1
    return max(1, k)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            hashes, bounds = shingle_sets(part.column("text"))
            sizes = np.diff(bounds)
            total = np.zeros((2, len(sizes)), np.uint64)
            some = np.flatnonzero(sizes)
            if len(some):
                total[0, some] = np.add.reduceat(hashes, bounds[some])
                total[1, some] = np.add.reduceat(mix(hashes), bounds[some])
            kept = np.minimum(sizes, SKETCH)
            sketch = hashes[ragged(bounds[:-1], kept)]
            columns = {"doc_id": part.column("doc_id"), "n_shingles": sizes, "set_1": total[0].view(np.int64), "set_2": total[1].view(np.int64)}
            yield pa.RecordBatch.from_pydict(columns | {"sketch": binary_rows(sketch, kept)})


def _hash_bytes(n_shingles: int) -> int:
    """Bytes of each hash in a set of ``n_shingles``."""
    width = 4
    while width < 8 and n_shingles > SHORT_SET << 4 * (width - 4):
        width += 1
    return width


def _shortened(hashes: np.ndarray, width: int) -> np.ndarray:
    """The first ``width`` bytes of ``hashes``, as 32-bit numbers if these are four."""
    if hashes.dtype == np.uint32:
        return hashes
    if width == 4:
        return (hashes >> np.uint64(32)).astype(np.uint32)
    return hashes >> np.uint64(64 - 8 * width) << np.uint64(64 - 8 * width)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            hashes, bounds = shingle_sets(part.column("text"))
            sizes = np.diff(bounds)
            widths = np.array([_hash_bytes(n) for n in sizes.tolist()])
            for width in np.unique(widths).tolist():
                rows = np.flatnonzero(widths == width)
                values = _shortened(hashes[ragged(bounds[rows], sizes[rows])], width)
                if width == 4:
                    sets = binary_rows(values, sizes[rows])
                else:
                    sets = binary_rows(values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width].ravel(), sizes[rows] * width)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id").take(pa.array(rows)), "shingles": sets})


def _set_of(shingles: bytes | pa.Buffer) -> np.ndarray:
    """The hashes that ``_full_sets`` wrote; the length tells their width."""
    width = next(w for w in range(4, 9) if _hash_bytes(len(shingles) // w) <= w)
    if width == 4:
        return np.frombuffer(shingles, np.uint32)
    values = np.zeros((len(shingles) // width, 8), np.uint8)
    values[:, :width] = np.frombuffer(shingles, np.uint8).reshape(-1, width)
    return values.view(">u8").ravel().astype(np.uint64)


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = [np.frombuffer(x.as_buffer(), np.uint64) for x in column]
    return np.concatenate(values) if values else np.zeros(0, np.uint64), np.fromiter(map(len, values), np.int64, len(values))


def _bin(values: np.ndarray) -> np.ndarray:
    return (mix(values) & np.uint64(BINS - 1)).astype(np.int64)


def _count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BINS, np.int64)
    for batch in batches:
        total += np.bincount(_bin(_joined(batch.column("sketch"))[0]), minlength=BINS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"bin": used, "n": total[used]})


def _rarest(counts: np.ndarray, percent: int):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, sizes = _joined(batch.column("sketch"))
            n_shingles = batch.column("n_shingles").to_numpy()
            text = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((values, counts[_bin(values)], text))
            needed = np.array([shared_at_least(min(int(n), SKETCH), percent) for n in n_shingles], np.int64)
            chosen = np.maximum(sizes - needed + 1, 0)
            at = order[ragged(np.cumsum(sizes) - sizes, chosen)]
            ids = np.repeat(batch.column("doc_id").to_numpy(), chosen)
            yield pa.RecordBatch.from_pydict({"value": values[at].view(np.int64), "doc_id": ids, "n_shingles": np.repeat(n_shingles, chosen)})

    return choose


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    width = min(_hash_bytes(len(a)), _hash_bytes(len(b)))
    a, b = _shortened(a, width), _shortened(b, width)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _shared_values(sketches: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many values each sketch of ``a`` shares with each other one of ``b``.
    A sketch is not compared with itself; its own place may hold any number."""
    text = np.repeat(np.arange(len(sketches)), [len(s) for s in sketches])
    values = np.concatenate(sketches)
    order = np.argsort(values, kind="stable")
    text, values = text[order], values[order]
    new = np.append(True, values[1:] != values[:-1])[: len(values)]
    several = np.diff(np.append(np.flatnonzero(new), len(values))) > 1
    at = np.cumsum(new) - 1
    text, at = text[several[at]], (np.cumsum(several) - 1)[at][several[at]]  # only values that two texts hold
    rows, columns = np.full(len(sketches), -1), np.full(len(sketches), -1)
    rows[a], columns[b] = np.arange(len(a)), np.arange(len(b))
    shared = np.zeros((len(a), len(b)), np.int32)
    n_values = int(several.sum())
    for first in range(0, n_values, COLUMNS):
        here = slice(*np.searchsorted(at, [first, first + COLUMNS]))
        held = np.zeros((2, max(len(a), len(b)), min(COLUMNS, n_values - first)), np.float32)
        for side, place in enumerate((rows[text[here]], columns[text[here]])):
            held[side, place[place >= 0], at[here][place >= 0] - first] = 1
        shared += (held[0, : len(a)] @ held[1, : len(b)].T).astype(np.int32)
    return shared


def _joining_links(percent: int):
    """Links between texts of one list that join different groups."""

    def compare(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        _, left, right = key
        sets = [_set_of(s) for s in block.shingles]
        ids, groups, n = block.doc_id.to_numpy(), block.component.to_numpy().copy(), block.n_shingles.to_numpy()
        needed = np.array([shared_at_least(min(int(x), SKETCH), percent) for x in n])
        own = block.own_block.to_numpy()
        a, b = np.flatnonzero(own == left), np.flatnonzero(own == right)
        shared = _shared_values([_shortened(s[:SKETCH], 4) for s in sets], a, b)  # sets are in order, so these are the sketches
        near = (shared >= np.maximum(needed[a][:, None], needed[b])) & (groups[a][:, None] != groups[b])
        near &= 100 * np.minimum(n[a][:, None], n[b]) >= percent * np.maximum(n[a][:, None], n[b])
        if left == right:
            near = np.triu(near)
        if checked := int(near.sum()) > 8 * len(block):  # cheaper for all pairs at once
            size = np.fromiter(map(len, sets), np.int64, len(sets))
            widths = np.array([_hash_bytes(n) for n in size.tolist()])
            both = np.zeros(near.shape, np.int32)
            for width in np.unique(widths).tolist():  # pairs are compared by the shorter hashes of the two
                held = [_shortened(s if w >= width else s[:0], width) for s, w in zip(sets, widths)]
                here = np.minimum(widths[a][:, None], widths[b]) == width
                both = np.where(here, _shared_values(held, a, b), both)
            near &= 100 * both >= percent * (size[a][:, None] + size[b] - both)
        x, y = np.nonzero(near)
        likely = np.argsort(-shared[x, y], kind="stable")  # so most pairs are in one group before their turn
        found = []
        for i, j in zip(a[x[likely]].tolist(), b[y[likely]].tolist()):
            if groups[i] != groups[j] and (checked or _alike(sets[i], sets[j], percent)):
                found.append((ids[i], ids[j]))
                groups[groups == groups[j]] = groups[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return compare


def _enough_shared(percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                keep.append(_alike(_set_of(x.as_buffer()), _set_of(y.as_buffer()), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return check


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough."""
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "set_a", "set_b").mapInArrow(_enough_shared(percent), "a bigint, b bigint")


def _compare_mixed_lists(entries: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Further links between texts that share a list but no group so far.
    Lists with the same members are compared once."""
    groups = linked_components(links).select(F.col("node").alias("doc_id"), "component")
    grouped = entries.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = grouped.groupBy("value", "members").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"))
    once = mixed.where("low != high").groupBy("members", "n").agg(F.min("value").alias("value"))
    n_blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    blocks = (
        grouped.join(once.select("value", "n"), "value")
        .withColumn("own_block", F.pmod(F.xxhash64("doc_id"), n_blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select("value", F.least("own_block", "other").alias("left"), F.greatest("own_block", "other").alias("right"), "own_block", "doc_id", "n_shingles", "component")
        .join(sets, "doc_id")
    )
    return blocks.groupBy("value", "left", "right").applyInPandas(_joining_links(percent), "a bigint, b bigint")


def _copies(sketches: DataFrame) -> DataFrame:
    """Texts with the same shingles as one with a smaller id, the ``first``.
    Copies are dealt out in parts, so that no task gets all of one text."""
    same = ["n_shingles", "set_1", "set_2"]
    dealt = sketches.where("n_shingles > 0").select("doc_id", *same, F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).alias("part"))
    parts = dealt.groupBy(*same, "part").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    groups = parts.groupBy(*same).agg(F.min("first").alias("first"), F.sum("n").alias("n")).where("n > 1").drop("n")
    return dealt.join(parts.drop("first", "n").join(groups, same), [*same, "part"]).where("doc_id != first").select("doc_id", "first")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group the texts of ``docs`` (``doc_id``, ``text``) whose sets of five-word
    shingles have a Jaccard similarity of at least ``percent`` / 100, directly
    or through others.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the least id of the
    group) and ``kept`` (whether the text has that id). Letters A to Z count as
    lower case. A text with fewer than five words is one shingle; null texts and
    texts without words are linked with nothing. Rows that repeat a ``doc_id``
    count as copies of one text if they are equal. An empty table gives no
    rows; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = stored(
        texts.mapInArrow(_sketches, "doc_id bigint, n_shingles bigint, set_1 bigint, set_2 bigint, sketch binary"), "sketches"
    )
    copies = stored(_copies(sketches), "copies")
    distinct = sketches.where("n_shingles > 0").join(copies, "doc_id", "left_anti").select("doc_id", "n_shingles", "sketch")

    bins = distinct.select("sketch").mapInArrow(_count_bins, "bin bigint, n bigint").groupBy("bin").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BINS, np.int64)
    counts[bins.bin.to_numpy(np.int64)] = bins.n.to_numpy(np.int64)
    entries = distinct.mapInArrow(_rarest(counts, percent), "value bigint, doc_id bigint, n_shingles bigint")
    lists = entries.groupBy("value").agg(
        F.min(F.struct("doc_id", "n_shingles")).alias("head"), F.count(F.lit(1)).alias("size"), F.sum(F.xxhash64("doc_id") % (1 << 40)).alias("members")
    ).where("size > 1")
    listed = stored(entries.join(lists, "value"), "shared-values")

    sets = stored(texts.join(listed.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_full_sets, "doc_id bigint, shingles binary"), "shingle-sets")
    smaller, larger = F.least("n_shingles", "head.n_shingles"), F.greatest("n_shingles", "head.n_shingles")
    with_first = listed.where((F.col("doc_id") != F.col("head.doc_id")) & (100 * smaller >= percent * larger))
    links = stored(_confirmed(with_first.select(F.col("head.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct(), sets, percent), "links")

    longer = listed.where("size > 2").select("value", "size", "members", "doc_id", "n_shingles")
    longest = longer.groupBy("doc_id").agg(F.max(F.struct("size", "value")).alias("longest")).select("doc_id", "longest.value")
    # Each text's longest list first: it joins most groups, and few other lists are mixed after that.
    for entries in (longer.join(longest, ["doc_id", "value"], "left_semi"), longer):
        late = _compare_mixed_lists(entries, links, sets, percent)
        links = links.unionByName(stored(late, "links"))

    copied = copies.select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    found = linked_components(links.unionByName(copied)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and the one to keep."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
