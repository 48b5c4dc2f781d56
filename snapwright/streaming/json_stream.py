"""The order model fed by raw JSON landing files as a stream.

Each landing file is one JSON document (one line or pretty-printed over many).
Files are read whole (``wholetext``), so a document never splits, and their
name and modification time come from the file source's ``_metadata`` column.
Every micro-batch quarantines the files that cannot become snapshots and
upserts the rest into the model (``plans.model_build.apply_and_commit``); the
explicit event schema is used, never one inferred from the files present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.plans import model_build
from snapwright.plans.month_rewrite import MonthPartitionedModel
from snapwright.sources import storage
from snapwright.sources.json_files import accepted_of, parse_files, rejected_of
from snapwright.streaming.landing import start


def landing_files(reader, landing_dir: str, bundled: bool = False) -> DataFrame:
    """File name, modification time (as arrival) and whole text of every
    file under ``landing_dir``; ``reader`` is ``spark.read`` or a configured
    ``spark.readStream``. With ``bundled`` the folder holds Parquet files with
    many landing files each, as ``file_name``, ``arrived_at`` and ``content``."""
    if bundled:
        return reader.schema("file_name string, arrived_at timestamp, content string").parquet(landing_dir)
    return (
        reader.format("text")
        .option("wholetext", "true")
        .load(landing_dir)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("value").alias("content"),
        )
    )


def json_model_batch_function(output_dir: str, initial_state: str | None, by_month: bool = True):
    """The ``foreachBatch`` function: quarantine, then upsert and rewrite the
    creation months that changed (without ``by_month``, commit a whole copy)."""
    models: list[MonthPartitionedModel] = []

    def apply(files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        parsed = parse_files(files).persist()
        try:
            storage.write_parquet(rejected_of(parsed), f"{output_dir}/quarantine/batch_id={batch_id}")
            if by_month:
                if not models:
                    models.append(MonthPartitionedModel(spark, output_dir))
                    models[0].initialize(initial_state)
                models[0].apply(accepted_of(parsed), batch_id)
            else:
                model_build.apply_and_commit(spark, accepted_of(parsed), output_dir, initial_state, batch_id)
        finally:
            parsed.unpersist()

    return apply


def start_json_model_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    initial_state: str | None = None,
    max_files_per_trigger: int = 10,
    trigger_seconds: float | None = 30.0,
    by_month: bool = True,
    bundled: bool = False,
):
    """Start the model stream over raw JSON files; returns the ``StreamingQuery``.
    State and tables are partitioned by creation month, unless ``by_month`` is
    false. ``bundled`` as in ``landing_files``."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        landing_files(reader, landing_dir, bundled)
        .writeStream.foreachBatch(json_model_batch_function(output_dir, initial_state, by_month))
        .option("checkpointLocation", checkpoint_dir)
    )
    return start(writer, trigger_seconds)


def quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every file the stream set aside, with its reason."""
    return spark.read.parquet(f"{output_dir}/quarantine")
