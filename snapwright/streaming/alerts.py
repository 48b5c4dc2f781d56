"""Orders that stay in an unfinished status for too long.

The state store keeps one small row per distinct snapshot, which Spark's own
aggregation maintains; no order is a single state entry. After each micro-batch
the status periods of the orders it touched are worked out anew from those rows,
and what they give replaces the order's earlier alerts. So a late snapshot
withdraws or corrects an alert, and the order of arrival doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.functions.ordering import SNAPSHOT_ORDER
from snapwright.operators.latest import content_key, valid_snapshots
from snapwright.operators.sequence import with_neighbours
from snapwright.schema import ORDER_KEY
from snapwright.sources import storage
from snapwright.streaming.landing import read_landing, start, stream_session
from snapwright.streaming.stateful import latest_changes

FINISHED = ["DELIVERED", "CANCELED"]
PERIODS = "array<struct<since:timestamp,order_status:string,moved_on_at:timestamp>>"


def distinct_updates(stream: DataFrame) -> DataFrame:
    """Streaming reduction to one row per distinct snapshot, from the copy with
    the least file name."""
    valid = valid_snapshots(stream.withColumn("_content", content_key(stream)))
    copy = F.min(F.struct("file_name", "arrived_at")).alias("copy")
    same = [F.min(c).alias(c) for c in ("event_time", "version_number")]
    return valid.groupBy(ORDER_KEY, "_content").agg(copy, *same, F.min(F.upper("stat_pedi")).alias("status")).select(
        ORDER_KEY, "_content", "event_time", "version_number", "copy.arrived_at", "copy.file_name", "status"
    )


def status_periods(snapshots: DataFrame) -> DataFrame:
    """The periods in which each order kept its ``status``: ``since``,
    ``order_status`` and ``moved_on_at``, null for the last one."""
    seen = with_neighbours(snapshots, [ORDER_KEY], SNAPSHOT_ORDER, ["status"])
    changes = seen.where(~F.col("prev_has") | ~F.col("status").eqNullSafe(F.col("prev_status"))).drop("prev_has", "prev_status")
    following = with_neighbours(changes, [ORDER_KEY], SNAPSHOT_ORDER, ["event_time"], previous=False, following=True)
    return following.select(ORDER_KEY, F.col("event_time").alias("since"), F.col("status").alias("order_status"), F.col("next_event_time").alias("moved_on_at"))


def _too_long(until, max_hours: float):
    return F.unix_micros(until) - F.unix_micros("since") > int(max_hours * 3_600_000_000)


def _renew_alerts(output_dir: str, max_hours: float):
    def apply(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        storage.write_parquet(changed, f"{output_dir}/snapshots/batch_id={batch_id}")
        orders = spark.read.parquet(f"{output_dir}/snapshots/batch_id={batch_id}").select(ORDER_KEY).distinct()
        known = latest_changes(spark, f"{output_dir}/snapshots", [ORDER_KEY, "_content"], batch_id)
        periods = status_periods(known.join(orders, ORDER_KEY, "left_semi"))
        unfinished = ~F.coalesce(F.col("order_status").isin(FINISHED), F.lit(False))
        stalled = periods.where(unfinished & (F.col("moved_on_at").isNull() | _too_long("moved_on_at", max_hours)))
        alerts = stalled.groupBy(ORDER_KEY).agg(F.collect_list(F.struct("since", "order_status", "moved_on_at")).alias("periods"))
        renewed = orders.join(alerts, ORDER_KEY, "left").withColumn("periods", F.coalesce("periods", F.array().cast(PERIODS)))
        storage.write_parquet(renewed, f"{output_dir}/alerts/batch_id={batch_id}")

    return apply


def start_stalled_orders_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_hours: float = 72,
    max_files_per_trigger: int = 10,
    trigger_seconds: float | None = 30.0,
    state_partitions: int | None = None,
):
    """Start the stream; returns the ``StreamingQuery``. Read the alerts with
    ``stalled_orders`` and the same ``max_hours``."""
    stream = read_landing(stream_session(spark, state_partitions), landing_dir, max_files_per_trigger)
    writer = (
        distinct_updates(stream)
        .writeStream.outputMode("update")
        .foreachBatch(_renew_alerts(output_dir, max_hours))
        .option("checkpointLocation", checkpoint_dir)
    )
    return start(writer, trigger_seconds)


def stalled_orders(spark: SparkSession, output_dir: str, max_hours: float = 72) -> DataFrame:
    """The alerts that stand: unfinished periods of more than ``max_hours``. One
    that still lasts is measured up to the newest event time seen."""
    newest = spark.read.parquet(f"{output_dir}/snapshots").agg(F.max("event_time")).first()[0]
    periods = latest_changes(spark, f"{output_dir}/alerts", [ORDER_KEY]).select(F.col(ORDER_KEY).alias("order_id"), F.inline("periods"))
    return periods.where(_too_long(F.coalesce("moved_on_at", F.lit(newest)), max_hours))
