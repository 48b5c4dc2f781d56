"""Reading corpora and keeping intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.sources.storage import new_folder, remove_own_folder

#: Spark's setting to remove shuffle files at the end of a query.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


_scopes: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Remove the folders that ``stored`` writes meanwhile; those taken out of
    the list that this gives, in order of writing, stay."""
    folders: list[str] = []
    _scopes.append(folders)
    try:
        yield folders
    finally:
        _scopes.remove(folders)
        for folder in folders:
            remove_own_folder(spark, folder)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of every query that is run meanwhile when it
    ends. Otherwise Spark keeps them until the driver collects its garbage, and
    those of many steps fill the disks together."""
    before = spark.conf.get(REMOVE_SHUFFLES, None)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(REMOVE_SHUFFLES)
        else:
            spark.conf.set(REMOVE_SHUFFLES, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the shared work folder and read back, so that
    later steps neither repeat its work nor depend on lost executors. What was
    shuffled for it is removed."""
    path = new_folder(df.sparkSession, purpose)
    if _scopes:
        _scopes[-1].append(path)
    with shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_volume(texts: DataFrame, column: str = "text") -> int:
    """Bytes of text in ``column``."""
    return texts.agg(F.sum(F.octet_length(column))).first()[0] or 0


def parts_for(size: float, each: float) -> int:
    """How many parts hold ``size`` when one holds about ``each``."""
    return max(1, -int(-size // each))
