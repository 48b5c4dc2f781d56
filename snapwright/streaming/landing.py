"""The landing folder a stream reads: files in the order_events layout
(``file_name``, ``arrived_at`` and the event columns), picked up oldest first,
at most N files per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapwright.schema import event_schema


def landing_schema() -> StructType:
    base = StructType.fromDDL("file_name string, arrived_at timestamp")
    return StructType(base.fields + event_schema().fields)


def read_landing(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 10, fmt: str = "parquet"
) -> DataFrame:
    """A streaming DataFrame over the landing folder with an explicit schema."""
    return (
        spark.readStream.format(fmt)
        .schema(landing_schema())
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing_dir)
    )


def stream_session(spark: SparkSession, state_partitions: int | None) -> SparkSession:
    """The session a stream runs in. Stateful operators keep the number of
    shuffle partitions of their first run for good (it is their number of
    state partitions), so streams take it as a parameter and apply it to a
    child session, leaving the caller's settings alone."""
    if not state_partitions:
        return spark
    child = spark.newSession()
    child.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return child


def start(writer, trigger_seconds: float | None):
    """Start a stream writer: until the available files are done when
    ``trigger_seconds`` is None, else on a processing-time trigger."""
    if trigger_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
