"""Where jobs keep their intermediate and output files, and how they replace
tables safely on plain Parquet.

Work folders live under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names shared storage. Only when
none is set and Spark runs in local mode does a job create one of its own.

Tables are never rewritten in place while being read: a job writes a new
complete copy into its own folder first and only then makes it the current one
(``commit``), so a failure at any point leaves the previous copy readable and a
retry converges.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data: the session's checkpoint folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="snapwright-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder name under the work root for one run."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def new_folder_in(parent: str, prefix: str) -> str:
    """A fresh folder name under ``parent`` (for one attempt of one step)."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself in this run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder was written completely (has ``_SUCCESS``)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_parquet_or_none(spark: SparkSession, path: str | None, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet data at ``path`` (in ``schema`` if given), or None when the
    path is missing or empty. Any other failure to read it is raised."""
    if not path:
        return None
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def commit(spark: SparkSession, log_dir: str, batch_id: int, **paths: str) -> None:
    """Record that ``batch_id`` is complete and where its outputs are. The log
    only grows; a repeated commit of the same batch is harmless."""
    row = {"batch_id": int(batch_id), **{k: str(v) for k, v in paths.items()}}
    schema = "batch_id bigint, " + ", ".join(f"{k} string" for k in paths)
    (
        spark.createDataFrame([row], schema)
        .withColumn("committed_at", F.current_timestamp())
        .coalesce(1)
        .write.mode("append")
        .parquet(log_dir)
    )


def newest_commit(spark: SparkSession, output_dir: str) -> dict | None:
    """The newest row of the commit log under ``output_dir``, if any."""
    log = read_parquet_or_none(spark, f"{output_dir}/_commits")
    if log is None:
        return None
    rows = log.orderBy(F.col("committed_at").desc(), F.col("batch_id").desc()).limit(1).collect()
    return rows[0].asDict() if rows else None


_BUCKETED = re.compile(r"_b(\d+)$")
#: Files written bucketed carry the bucket's number.
_BUCKET_FILE = re.compile(r"_\d{5}\.c\d+[^/]*$")


def bucketed_path(path: str, buckets: int | None) -> str:
    """The folder name that records a bucket count (``<path>_b<n>``)."""
    return f"{path}_b{buckets}" if buckets else path


def buckets_of(spark: SparkSession, path: str | None) -> int | None:
    """The bucket count a folder name records, if its files are bucketed."""
    m = _BUCKETED.search(path.rstrip("/")) if path else None
    data = read_parquet_or_none(spark, path) if m else None
    return int(m.group(1)) if data is not None and any(map(_BUCKET_FILE.search, data.inputFiles())) else None


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``df`` to ``path`` hash-bucketed and sorted by ``key``. Spark
    writes buckets only through a catalog table, so a table of a unique name
    is created over the path and dropped again; the files stay."""
    name = f"snapwright_write_{uuid.uuid4().hex[:12]}"
    (
        df.write.bucketBy(buckets, key)
        .sortBy(key)
        .mode("overwrite")
        .option("path", path)
        .saveAsTable(name)
    )
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")


def read_bucketed(spark: SparkSession, path: str, schema_ddl: str, key: str, buckets: int) -> DataFrame:
    """Read bucketed files so joins on ``key`` reuse their partitioning:
    the path is declared (once) as an external table with its bucket spec."""
    name = "snapwright_bucketed_" + hashlib.sha1(path.encode()).hexdigest()[:16]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return spark.table(name)
