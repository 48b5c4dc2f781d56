"""How conversations share their first turns: a trie over all of them.

A conversation is a path of turns. Paths are sorted over the whole cluster and
cut into shards, each a range of prefixes. A shard numbers its turns densely and
packs its trie into two arrays: the child of slot ``s`` for turn ``t`` lies at
``BASE[s] + t``, which holds if ``CHECK`` names ``s`` there. Walking all paths
through the arrays gives each node's figures.

Only nodes on a shard's first and last path can also lie in other shards. Their
figures are added up over the shards; what two neighbouring shards both counted
follows from their two paths at the border and is taken off again. So a prefix
that a great many conversations share is worked on in as many shards as it fills.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapwright.llm.tables import parts_for, stored
from snapwright.llm.tokens import text_slices

#: Bytes by which a turn is known in a path.
TURN_BYTES = 16
#: Bytes of paths in a sorted part, and in a shard.
PART_BYTES = 64 << 20
SHARD_BYTES = 4 << 20

FIGURES = ["n_convs", "n_children", "n_leaves", "saved_chars"]
NODES = (
    "shard bigint, key binary, parent_key binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_chars bigint, ends string, ends_sha256 string, first binary, last binary, last_chars binary"
)


@dataclass
class DoubleArray:
    """A packed trie; its root is slot 0."""

    base: np.ndarray
    check: np.ndarray

    @classmethod
    def pack(cls, parents: np.ndarray, codes: np.ndarray) -> DoubleArray:
        """The trie whose node ``i + 1`` is the child of node ``parents[i]``
        for code ``codes[i]``. Sets of siblings are placed first, where all of
        them fit; only children then fill the holes."""
        order = np.lexsort((codes, parents))
        codes, owners = codes[order], parents[order]
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        sizes = np.diff(np.append(starts, len(codes)))
        slots = np.zeros(len(codes) + 1, np.int64)
        used = np.zeros(2 * len(codes) + int(codes.max(initial=0)) + 2, bool)
        used[0], low, top = True, 1, 1
        for group in np.argsort(-sizes, kind="stable")[: int((sizes > 1).sum())]:
            own = slice(starts[group], starts[group] + sizes[group])
            places = codes[own] - codes[own.start]
            if top + places[-1] >= len(used):
                used = np.append(used, np.zeros(len(used) + places[-1], bool))
            free = np.flatnonzero(~used[low:top][: 1 << 12])[: max(1, 4096 // len(places))] + low
            fits = ~used[free[:, None] + places].any(axis=1)
            at = int(free[fits.argmax()]) if fits.any() else top
            used[at + places] = True
            slots[order[own] + 1] = at + places
            top = max(top, at + int(places[-1]) + 1)
            while used[low]:
                low += 1
        single = starts[sizes == 1]
        holes = np.flatnonzero(~used)
        if len(holes) < len(single):
            holes = np.append(holes, np.arange(len(used), len(used) + len(single)))
        slots[order[single] + 1] = holes[: len(single)]
        trie = cls(*np.full((2, int(slots.max()) + 1), -1))
        trie.base[slots[owners]] = slots[order + 1] - codes
        trie.check[slots[1:]] = slots[parents]
        return trie

    def step(self, slots: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The child of each slot for each code, or -1."""
        to = self.base[slots] + codes
        inside = (to > 0) & (to < len(self.check))
        return np.where(inside & (self.check[np.where(inside, to, 0)] == slots), to, -1)


def _pack(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> DoubleArray:
    """The trie of sorted paths: ``lengths`` codes from each of ``starts`` on."""
    parents, labels = [], []
    rows, nodes, n, depth = np.arange(len(starts)), np.zeros(len(starts), np.int64), 1, 0
    while True:
        more = lengths[rows] > depth
        rows, nodes = rows[more], nodes[more]
        if not len(rows):
            return DoubleArray.pack(np.concatenate([*parents, np.zeros(0, np.int64)]), np.concatenate([*labels, np.zeros(0, np.int64)]))
        here = codes[starts[rows] + depth]
        new = np.ones(len(rows), bool)
        new[1:] = (nodes[1:] != nodes[:-1]) | (here[1:] != here[:-1])
        parents.append(nodes[new])
        labels.append(here[new])
        nodes = n + np.cumsum(new) - 1
        n, depth = n + int(new.sum()), depth + 1


def _prefix_keys(path: bytes) -> list[bytes]:
    """A key for every prefix of ``path``, from no turn to all."""
    digest = hashlib.md5(usedforsecurity=False)
    keys = [digest.digest()]
    for at in range(0, len(path), TURN_BYTES):
        digest.update(path[at : at + TURN_BYTES])
        keys.append(digest.digest())
    return keys


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _walk(shard: int, ids: np.ndarray, paths: list[bytes], chars: np.ndarray) -> pa.RecordBatch:
    """All nodes of the trie of sorted ``paths`` with their figures."""
    lengths = np.array([len(p) // TURN_BYTES for p in paths])
    starts = np.cumsum(lengths) - lengths
    turns, codes = np.unique(np.frombuffer(b"".join(paths), f"S{TURN_BYTES}"), return_inverse=True)
    trie = _pack(codes, starts, lengths)
    rows, slots, above, depth, levels = np.arange(len(ids)), np.zeros(len(ids), np.int64), np.full(len(ids), -1), 0, []
    border = {0: 0}, {0: 0}  # slots on the first and the last path, with their depth
    while len(rows):
        runs = np.flatnonzero(np.diff(slots, prepend=-1))
        ended = np.add.reduceat((lengths[rows] == depth).astype(np.int64), runs)
        last = chars[starts[rows[runs]] + depth - 1] if depth else np.zeros(1, np.int64)
        levels.append((slots[runs], above[runs], np.full(len(runs), depth), np.diff(np.append(runs, len(rows))), np.minimum.reduceat(ids[rows], runs), last, rows[runs], ended))
        for on, row in zip(border, (0, len(ids) - 1)):
            at = np.searchsorted(rows, row)
            if at < len(rows) and rows[at] == row:
                on[int(slots[at])] = depth
        more = lengths[rows] > depth
        rows, above = rows[more], slots[more]
        slots, depth = trie.step(above, codes[starts[rows] + depth]), depth + 1
    slot, parent, depths, n_convs, least, last, first_row, ended = (np.concatenate(c) for c in zip(*levels))
    children, leaves, saved, conv = np.zeros((4, len(trie.check)), np.int64)
    np.add.at(children, parent[1:], 1)
    leaves[slot] = children[slot] == 0
    saved[slot], conv[slot] = (n_convs - 1) * last, least
    for level in reversed(levels[1:]):
        np.add.at(leaves, level[1], leaves[level[0]])
        np.add.at(saved, level[1], saved[level[0]])
    keys = {s: k for on, path in zip(border, (paths[0], paths[-1])) for s, k in zip(on, _prefix_keys(path))}
    names = list(map(str, ids.tolist()))
    joined = [",".join(names[a : a + n]) for a, n in zip(first_row.tolist(), ended.tolist())]
    own_keys, parent_keys = ([keys.get(s) for s in c.tolist()] for c in (slot, parent))
    shared = np.array([k is not None for k in own_keys])
    below_shared = np.array([k is not None for k in parent_keys])
    nothing = [None] * (len(slot) - 1)
    columns = [
        np.full(len(slot), shard), own_keys, parent_keys, least, depths, pa.array(conv[parent], mask=below_shared | (parent < 0)), n_convs,
        children[slot], leaves[slot], saved[slot], pa.array(joined, pa.string(), mask=~shared),
        [None if s else _sha256(text) for s, text in zip(shared, joined)],
        [paths[0], *nothing], [paths[-1], *nothing], [chars[len(chars) - lengths[-1] :].tobytes(), *nothing],
    ]
    kinds = {"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [c.split() for c in NODES.split(", ")]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, kinds[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in text_slices(batch, "path", SHARD_BYTES):
            chars = part.column("chars").flatten().to_numpy().astype(np.int64)
            yield _walk(shard, part.column("conv_id").to_numpy(), part.column("path").to_pylist(), chars)
            shard += 1


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For shards that follow each other, what both counted of the nodes they share."""
    for batch in batches:
        for last, chars, first in zip(*(batch.column(c).to_pylist() for c in ("last", "last_chars", "next_first"))):
            turns = [np.frombuffer(p, f"S{TURN_BYTES}") for p in (last, first)]
            n = min(map(len, turns))
            differ = np.flatnonzero(turns[0][:n] != turns[1][:n])
            common = int(differ[0]) if len(differ) else n
            own = np.append(0, np.frombuffer(chars, np.int64)[:common])
            yield pa.RecordBatch.from_pydict({
                "key": _prefix_keys(last[: common * TURN_BYTES]),
                "n_convs": np.zeros(common + 1, np.int64),
                "n_children": -(np.arange(common + 1) < common).astype(np.int64),
                "n_leaves": np.full(common + 1, -int(len(turns[0]) == common)),
                "saved_chars": own[::-1].cumsum()[::-1],
            })


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each key's ``ends``, which come in order and piece by piece."""
    key, digest = None, None
    for batch in batches:
        done = []
        for k, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if k == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = k, hashlib.sha256()
            digest.update(ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["key", "ends_sha256"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def shared_prefixes(conversations: DataFrame) -> DataFrame:
    """The trie of ``conversations`` (``conv_id``, ``turns``: an array of
    structs with ``role`` and ``text``), one row per node.

    A node is a sequence of first turns that some conversation starts with; the
    root has none. Its name is ``conv_id``, the least conversation that starts
    with it, and ``depth``, its turns; ``parent_conv_id`` is its parent's
    (null for the root). ``n_convs`` start with it, ``n_children`` turns follow
    it, ``n_leaves`` nodes at or below it have none. ``saved_chars`` says how
    much text needs to be read only once at or below it: the characters of each
    node's last turn, for all its conversations but one. ``ends_sha256`` is a
    digest of the ids of those that end at it, ascending, with commas between.

    A null role or text is empty, and a conversation without turns ends at the
    root. Rows without ``conv_id`` are left out; those that repeat one count
    each. A conversation's turns are held together, as 20 bytes each. An empty
    table gives no rows; other columns are ignored.
    """
    spark = conversations.sparkSession
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))

    def name(turn):
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))

    paths = stored(
        conversations.where(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("bigint").alias("conv_id"),
            F.unhex(F.array_join(F.transform(turns, name), "")).alias("path"),
            F.transform(turns, lambda t: F.coalesce(F.char_length(t["text"]), F.lit(0))).alias("chars"),
        ),
        "conversation-paths",
    )
    size = paths.agg(F.sum(F.length("path"))).first()[0] or 0
    parts = max(parts_for(size, PART_BYTES), spark.sparkContext.defaultParallelism)
    ordered = paths.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = stored(ordered.mapInArrow(_shards, NODES), "conversation-tries")

    figures = [F.sum(c).alias(c) for c in FIGURES]
    borders = nodes.where("depth = 0").select("last", "last_chars", F.lead("first").over(Window.orderBy("shard")).alias("next_first"))
    twice = borders.where(F.col("next_first").isNotNull()).mapInArrow(_counted_twice, "key binary, " + ", ".join(f"{c} bigint" for c in FIGURES))
    shared = nodes.where(F.col("key").isNotNull())
    merged = shared.unionByName(twice, allowMissingColumns=True).groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"), *figures
    )
    digests = shared.where("ends != ''").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard").mapInArrow(
        _digests, "key binary, ends_sha256 string"
    )
    merged = stored(merged.join(digests, "key", "left").fillna(_sha256(""), "ends_sha256"), "conversation-borders")
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    # A parent on a border has its name from all shards. It is looked up shard by shard, so no key is hot.
    named = shared.select("shard", F.col("key").alias("parent_key")).join(above, "parent_key")
    inner = nodes.where(F.col("key").isNull())
    columns = ["conv_id", "depth", "parent_conv_id", *FIGURES, "ends_sha256"]
    return (
        inner.where(F.col("parent_key").isNull()).select(columns)
        .unionByName(inner.where(F.col("parent_key").isNotNull()).drop("parent_conv_id").join(named, ["shard", "parent_key"]).select(columns))
        .unionByName(merged.join(above, "parent_key", "left").select(columns))
    )
