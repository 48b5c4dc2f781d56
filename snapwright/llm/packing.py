"""Packing documents into fixed-length training sequences that keep a mixture.

Every source has a queue of documents. Deficit round-robin visits the queues in
turn: each visit grants a source its share of one sequence, and the source
serves pieces of its documents while its balance lasts. What a source could not
use, or served beyond its grant, stays in its balance, so all windows together
follow the target proportions closely while pieces stay long enough to train on.

The corpus is cut into shards by a hash of the document id, so a dominating
source is spread over all of them. The balance with which a source starts a
shard follows from the token counts of the shards before, so shards are packed
in parallel and still carry their deficits on.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapwright.llm.tables import parts_for, read_table, stored, text_volume
from snapwright.llm.tokens import BYTE_BPE, binary_rows, encoder, ids_with_end, text_slices, tokenizer_path

SEQUENCE_TOKENS = 1024
SHARD_BYTES = 8 << 20
#: Shortest piece that a source serves from a longer document.
GRAIN = 256

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, source string, ids binary"
)


def tokenized(docs: DataFrame, tokenizer: str, end_id: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns ``extra``, ``n_tokens``, ``id_bytes`` (width of
    an id) and ``ids`` of each text with ``end_id`` appended. A null text is
    empty and has that one id."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, lengths = ids_with_end(enc, part.column("text"), end_id)
                columns = {c: part.column(c) for c in ("doc_id", *extra)}
                width = np.full(len(lengths), ids.itemsize, np.int32)
                yield pa.RecordBatch.from_pydict(columns | {"n_tokens": lengths, "id_bytes": width, "ids": binary_rows(ids, lengths)})

    columns = docs.select("doc_id", *extra, "text")
    kept = ", ".join(f"{c} {t}" for c, t in columns.dtypes[:-1])
    return columns.mapInArrow(encode, f"{kept}, n_tokens bigint, id_bytes int, ids binary")


def round_robin(
    queues: dict[str, deque], share: dict[str, float], balance: dict[str, float], window: int, grain: int
) -> Iterator[tuple[str, int, int, int]]:
    """Serve ``queues`` of (key, n_tokens) until they are empty. Yields
    (source, key, start, length) in the order in which tokens fill windows;
    no piece crosses the end of a window. Sources without a share wait until
    the others are empty, and then share by the tokens they have."""
    room, begun = window, dict.fromkeys(queues, 0)
    active = deque(sorted(queues))
    while active:
        if not any(share[s] > 0 for s in active):
            left = {s: sum(size for _, size in queues[s]) for s in active}
            share = share | {s: n / max(1, sum(left.values())) for s, n in left.items()}
        source = active.popleft()
        queue = queues[source]
        balance[source] += share[source] * window
        while queue:
            key, size = queue[0]
            left = size - begun[source]
            if balance[source] < min(left, grain) and active:
                break
            length = min(left, room, max(grain, int(balance[source])))
            yield source, key, begun[source], length
            balance[source] -= length
            room = room - length or window
            begun[source] += length
            if begun[source] == size:
                queue.popleft()
                begun[source] = 0
        if queue:
            active.append(source)


def _pack_shard(window: int, grain: int):
    def pack(docs: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values("doc_id", kind="stable").reset_index(drop=True)
        share = dict(zip(starts.source, starts.share))
        balance = dict(zip(starts.source, starts.balance))
        queues: dict[str, deque] = {s: deque() for s in share}
        for row, (source, size) in enumerate(zip(docs.source, docs.n_tokens)):
            queues[source].append((row, int(size)))
        base, filled = int(docs.shard.iloc[0]) << 32 if len(docs) else 0, 0
        ids = [np.frombuffer(x, np.uint16 if w == 2 else np.uint32) for x, w in zip(docs.ids, docs.id_bytes)]
        rows = []
        for source, row, start, length in round_robin(queues, share, balance, window, grain):
            piece = ids[row][start : start + length].astype("<u4").tobytes()
            rows.append(
                (docs.doc_id[row], start, length, zlib.crc32(piece), docs.n_tokens[row], base + filled // window, filled % window, source, piece)
            )
            filled += length
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 0,
    window: int = SEQUENCE_TOKENS,
    mixture: dict[str, float] | None = None,
    grain: int = GRAIN,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack every token of ``docs`` (``doc_id``, ``text``, ``source``) into
    sequences of ``window`` ids.

    ``mixture`` maps sources to target weights. Without it the target is each
    source's share of all tokens, so all queues end together. With it, sources
    named with more weight are served sooner; nothing is left out, and what
    remains at the end of a shard comes from the other sources.

    Returns one row per piece with its ids as little-endian unsigned 32-bit
    integers. Only the last sequence of a shard can be shorter than ``window``.
    A null text gives its end id alone, a null source is a source of its own,
    an empty table gives no rows, and other columns are ignored. Rows that
    repeat a ``doc_id`` are packed each for itself.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
    shards = parts_for(text_volume(docs), shard_bytes)
    tokens = stored(tokenized(docs, tokenizer, end_id, ("source",)), "packing-tokens").withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards))
    )
    counts = tokens.groupBy("shard", "source").agg(F.sum("n_tokens").alias("n"))
    before = (Window.unboundedPreceding, -1)
    totals = counts.groupBy("shard").agg(F.sum("n").alias("all")).select(
        "shard", F.coalesce(F.sum("all").over(Window.orderBy("shard").rowsBetween(*before)), F.lit(0)).alias("all_before")
    )
    sources = counts.groupBy("source").agg(F.sum("n").cast("double").alias("own")).withColumn("weight", F.col("own"))
    if mixture:
        named = [F.when(F.col("source") == s, F.lit(float(w))) for s, w in mixture.items()]
        sources = sources.withColumn("weight", F.coalesce(*named, F.lit(0.0)))
    all_weight = F.sum("weight").over(Window.partitionBy())
    share = F.coalesce(F.try_divide(F.col("weight"), all_weight), F.lit(0.0))
    supply = F.col("own") / F.sum("own").over(Window.partitionBy())
    shares = sources.select("source", share.alias("share"), supply.alias("supply"))
    own_before = F.coalesce(F.sum("n").over(Window.partitionBy("source").orderBy("shard").rowsBetween(*before)), F.lit(0))
    # Owed is what the shards before lacked of a source against the whole corpus: only that can later ones make up for.
    owed = F.when(F.col("share") > 0, F.col("supply") * F.col("all_before") - F.col("own_before")).otherwise(0.0)
    starts = (
        counts.withColumn("own_before", own_before)
        .join(totals, "shard")
        .join(shares, "source")
        .select(F.col("shard").alias("shard"), F.col("source").alias("source"), "share", owed.alias("balance"))
    )
    return tokens.groupBy("shard").cogroup(starts.groupBy("shard")).applyInPandas(_pack_shard(window, grain), PIECES)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in its sequence of 1024 tokens, with a
    checksum of its ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(BYTE_BPE))
    return pieces.drop("ids")
