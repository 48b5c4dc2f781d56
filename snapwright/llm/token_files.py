"""Token files: the ids of a corpus, compressed by how often each id occurs.

A token file is a folder with two Parquet tables. ``codebook`` holds the length
of every id's code; lengths alone define canonical codes. ``ids`` holds the
documents in ascending order of ``doc_id``, many to a row: their ids and sizes,
the joined codes, and the bit at which each block of ids starts, so that a
reader can start at any block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapwright.llm import huffman
from snapwright.llm.packing import tokenized
from snapwright.llm.tables import parts_for, read_table, stored
from snapwright.llm.tokens import WORD_BPE, binary_rows, tokenizer_path
from snapwright.sources.storage import new_folder

#: Ids that one row of a file holds, unless one document has more.
ROW_IDS = 1 << 20
#: Ids that one part of a file holds.
PART_IDS = 8 << 20
#: Parts whose first positions are sent to every executor.
BROADCAST_PARTS = 100_000

IDS = (
    "part int, first_id bigint, n_ids bigint, doc_ids binary, doc_sizes binary, "
    "block_bits binary, codes binary"
)


def _ids_of(batch: pa.RecordBatch) -> list[np.ndarray]:
    widths = batch.column("id_bytes").to_pylist()
    return [np.frombuffer(x.as_buffer(), np.uint16 if w == 2 else np.uint32) for x, w in zip(batch.column("ids"), widths)]


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        if batch.num_rows:
            found = np.bincount(np.concatenate(_ids_of(batch)), minlength=len(total))
            found[: len(total)] += total
            total = found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"id": used, "n": total[used]})


def _writer(lengths: np.ndarray):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = huffman.canonical_codes(lengths)
        part, first = TaskContext.get().partitionId(), 0

        def row(docs: list[int], ids: list[np.ndarray]) -> pa.RecordBatch:
            joined = np.concatenate(ids)
            data, blocks = huffman.encode(joined, lengths, codes)
            values = (part, first, len(joined), np.array(docs, "<i8").tobytes(), np.array([len(x) for x in ids], "<i8").tobytes(), blocks.astype("<i8").tobytes(), data)
            types = [pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 4]
            names = [c.split()[0] for c in IDS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        docs, ids, held = [], [], 0
        for batch in batches:
            for doc, x in zip(batch.column("doc_id").to_pylist(), _ids_of(batch)):
                if held and held + len(x) > ROW_IDS:
                    yield row(docs, ids)
                    first, docs, ids, held = first + held, [], [], 0
                docs.append(doc)
                ids.append(x)
                held += len(x)
        if held:
            yield row(docs, ids)

    return write


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode the whole texts of ``docs`` (``doc_id``, ``text``), append
    ``end_id`` to each, and write them to the new folder ``path``.

    A null text is empty and keeps its end id. Rows without ``doc_id`` are left
    out, as no reader could ask for them; rows that repeat one are all kept. An
    empty table gives an empty file. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokens = stored(tokenized(docs.where(F.col("doc_id").isNotNull()), tokenizer, end_id), "token-ids")
    counted = tokens.select("ids", "id_bytes").mapInArrow(_count_ids, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    found = counted.toPandas()  # at most one row for each entry of the vocabulary
    counts = np.zeros(int(found.id.max()) + 1 if len(found) else 1, np.int64)
    counts[found.id.to_numpy(np.int64)] = found.n.to_numpy(np.int64)
    lengths = huffman.code_lengths(counts)
    book = spark.createDataFrame([(lengths.tobytes(),)], "lengths binary")
    book.coalesce(1).write.parquet(f"{path}/codebook")
    parts = parts_for(int(counts.sum()), PART_IDS)
    ordered = tokens.select("doc_id", "id_bytes", "ids").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_writer(lengths), IDS).write.option("compression", "none").parquet(f"{path}/ids")


def _reader(lengths: np.ndarray):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decoding_table(lengths)
        for batch in batches:
            for r in batch.to_pylist():
                ids = huffman.decode(r["codes"], np.frombuffer(r["block_bits"], "<i8"), r["n_ids"], table)
                sizes = np.frombuffer(r["doc_sizes"], "<i8")
                starts = r["first_id"] + np.cumsum(sizes) - sizes
                columns = {"part": np.full(len(sizes), r["part"], np.int32), "doc_id": np.frombuffer(r["doc_ids"], "<i8")}
                yield pa.RecordBatch.from_pydict(columns | {"start": starts, "n_tokens": sizes, "ids": binary_rows(ids.astype("<u4"), sizes)})

    return read


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a token file: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` as little-endian unsigned
    32-bit integers."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/codebook").first().lengths, np.uint8)
    rows = spark.read.schema(IDS).parquet(f"{path}/ids")
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = parts.select(F.col("part").alias("of_part"), F.coalesce(before, F.lit(0)).alias("base"))
    if parts.count() <= BROADCAST_PARTS:  # else the ids themselves are shuffled to their bases
        bases = F.broadcast(bases)
    docs = rows.mapInArrow(_reader(lengths), "part int, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    return docs.join(bases, docs.part == bases.of_part).select(
        "doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids"
    )


def token_file_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token file, read it back, and return each
    document's place and a checksum of its ids."""
    path = new_folder(spark, "token-file")
    write_token_file(read_table(spark, tables_dir, "documents"), path, tokenizer_path(WORD_BPE))
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
