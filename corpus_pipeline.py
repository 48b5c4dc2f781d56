"""A corpus made ready for training, stage by stage.

Texts in no known language go, then near-duplicates, then passages that earlier
texts hold, then texts with benchmark passages. What is left is packed into
training sequences. Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.llm.decontamination import contaminated
from snapwright.llm.language import in_known_language
from snapwright.llm.minhash import near_duplicates
from snapwright.llm.packing import pack_documents
from snapwright.llm.suffixes import remove_shared_passages
from snapwright.llm.tables import read_table, stored, temporary_tables
from snapwright.llm.tokens import BYTE_BPE, tokenizer_path
from snapwright.sources.storage import remove_own_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in. Wrong and
    missing labels are set. Null texts and texts without a letter go. An empty
    table gives no rows, here and in all later stages."""
    return in_known_language(docs, COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(COLUMNS)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the long passages that earlier ones hold. Texts that
    share none stay as they are; those with nothing left go."""
    cut = remove_shared_passages(docs, COLUMNS)
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("kept")).otherwise(F.col("text"))
    return (
        cut.where(~changed | (F.col("n_removed") < F.col("n_words")))
        .withColumn("text", text)
        .withColumn("n_chars", F.when(changed, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
        .select(COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark. Of rows that repeat a
    ``doc_id`` one stays. Only ids are compared across the table: texts are not
    shuffled or sorted, but for those of repeated ids."""
    ids = contaminated(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    clean = docs.join(stored(ids, "contaminated-ids"), "doc_id", "left_anti").select(COLUMNS)
    several = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("doc_id").alias("repeated"))
    several = stored(several, "repeated-ids")
    repeats = F.col("doc_id").eqNullSafe(F.col("repeated"))
    once = clean.join(several, repeats, "left_anti")
    return once.unionByName(clean.join(several, repeats, "left_semi").dropDuplicates(["doc_id"]))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every piece of every document in its training sequence, with its ids."""
    return pack_documents(docs, tokenizer_path(BYTE_BPE))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("shared passages", cut_shared_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. What a stage wrote is removed once the
    next one is done."""
    docs, last = read_table(spark, tables_dir, "documents"), None
    for name, stage in STAGES:
        with temporary_tables(spark) as folders:
            docs = stored(stage(spark, docs, tables_dir), "corpus-" + name.replace(" ", "-"))
            result = folders.pop()
        if last:
            remove_own_folder(spark, last)
        last = result
    return docs
