"""Stateful streams over the landing folder.

Each stream keeps its state in Spark's checkpointed state store (the status
counts through ``applyInPandasWithState``), writes what a micro-batch
changed to ``{output}/changes/batch_id=N`` (rewritten whole on a retry, so a
retried batch leaves the same files), and never uses a watermark: rows of any
lateness update the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.functions.ordering import SNAPSHOT_ORDER
from snapwright.operators.latest import content_key, valid_snapshots
from snapwright.schema import EVENT_TIME_TEXT, ORDER_KEY
from snapwright.sources import storage
from snapwright.streaming.landing import read_landing, start, stream_session

LATEST_COLUMNS = [ORDER_KEY, "dat_atui", "num_ulti_vers_sist", "file_name", "stat_pgto", "stat_pedi"]


def latest_changes(spark: SparkSession, changes_dir: str, keys: list[str], up_to: int | None = None) -> DataFrame:
    """The newest written row of each key across the batches of a change log."""
    log = spark.read.parquet(changes_dir)
    if up_to is not None:
        log = log.where(F.col("batch_id") <= up_to)
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r")).select(
        *keys, *[F.col("_r")[c].alias(c) for c in cols]
    )


def _write_changes(batch: DataFrame, output_dir: str, batch_id: int, name: str = "changes") -> None:
    storage.write_parquet(batch, f"{output_dir}/{name}/batch_id={batch_id}")


def latest_state_updates(stream: DataFrame) -> DataFrame:
    """Streaming reduction to the greatest valid snapshot per order; in update
    mode each micro-batch emits only the orders it changed."""
    valid = valid_snapshots(stream)
    payload = F.struct(
        F.col("event_time").alias("dat_atui"), "num_ulti_vers_sist", "file_name", "stat_pgto", "stat_pedi"
    )
    order = F.struct(*SNAPSHOT_ORDER)
    return valid.groupBy(ORDER_KEY).agg(F.max_by(payload, order).alias("w")).select(ORDER_KEY, "w.*")


def start_latest_state_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 10,
    trigger_seconds: float | None = 30.0,
    state_partitions: int | None = None,
):
    """Keep the latest snapshot per order; changed orders go to the change log."""
    updates = latest_state_updates(read_landing(stream_session(spark, state_partitions), landing_dir, max_files_per_trigger))
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: _write_changes(df, output_dir, bid))
        .option("checkpointLocation", checkpoint_dir)
    )
    return start(writer, trigger_seconds)


def latest_state(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per order, the last row the latest-state stream emitted."""
    return latest_changes(spark, f"{output_dir}/changes", [ORDER_KEY]).select(*LATEST_COLUMNS)


# Per-order state of the status-count stream: the current snapshot's
# ordering (event micros, has-version flag, version, arrival micros, file
# name) and its status.
STATUS_STATE_SCHEMA = "t long, hv int, v string, a long, f string, s string"
STATUS_DELTA_SCHEMA = "order_status string, delta long"


def _status_delta_function():
    """The per-order function of the status-count stream, built inside a
    factory so Spark ships it to tasks by value (it needs only pandas)."""

    def deltas(key, frames, state):
        import pandas as pd

        had = state.exists
        old = tuple(state.get) if had else None
        if had:
            old = (*old[:2], int(old[2]), *old[3:])
        best = old
        for pdf in frames:
            for row in pdf.itertuples(index=False):
                status = None if pd.isna(row.s) else row.s
                cand = (int(row.t), int(row.hv), int(row.v), int(row.a), row.f, status)
                if best is None or cand[:5] > best[:5]:
                    best = cand
        if best is None or (had and best[:5] == old[:5]):
            return
        state.update((*best[:2], str(best[2]), *best[3:]))
        rows = [(best[5], 1)]
        if had:
            rows.append((old[5], -1))
        yield pd.DataFrame(rows, columns=["order_status", "delta"])

    return deltas


def status_deltas(stream: DataFrame) -> DataFrame:
    """Streaming -1/+1 changes of the per-status order counts: each order's
    current snapshot lives in the state store, and an order whose current
    snapshot changes leaves its old status and enters its new one."""
    valid = valid_snapshots(stream).select(
        ORDER_KEY,
        F.unix_micros("event_time").alias("t"),
        F.col("version_number").isNotNull().cast("int").alias("hv"),
        F.coalesce(F.col("version_number"), F.lit(0)).cast("string").alias("v"),
        F.unix_micros("arrived_at").alias("a"),
        F.col("file_name").alias("f"),
        F.col("stat_pedi").alias("s"),
    )
    return valid.groupBy(ORDER_KEY).applyInPandasWithState(
        _status_delta_function(), STATUS_DELTA_SCHEMA, STATUS_STATE_SCHEMA, "append", "NoTimeout"
    )


def _status_counts_batch(output_dir: str):
    """Add a micro-batch's deltas to the counts of the previous batch; only
    the small per-status table is read and written."""

    def apply(deltas: DataFrame, batch_id: int) -> None:
        spark = deltas.sparkSession
        counts = storage.read_parquet_or_none(spark, f"{output_dir}/counts")
        parts = [deltas.groupBy("order_status").agg(F.sum("delta").alias("n_orders"))]
        if counts is not None:
            previous = counts.where(F.col("batch_id") < batch_id)
            last = previous.agg(F.max("batch_id")).first()[0]
            if last is not None:
                parts.append(previous.where(F.col("batch_id") == last).select("order_status", "n_orders"))
        total = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        new = (
            total.groupBy("order_status")
            .agg(F.sum("n_orders").cast("bigint").alias("n_orders"))
            .where(F.col("n_orders") != 0)
        )
        _write_changes(new, output_dir, batch_id, "counts")

    return apply


def start_status_counts_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 10,
    trigger_seconds: float | None = 30.0,
    state_partitions: int | None = None,
):
    """Orders per current order status, kept up to date per micro-batch from
    -1/+1 changes; an order that moves leaves its old status."""
    writer = (
        status_deltas(read_landing(stream_session(spark, state_partitions), landing_dir, max_files_per_trigger))
        .writeStream.outputMode("append")
        .foreachBatch(_status_counts_batch(output_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return start(writer, trigger_seconds)


def status_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The counts written by the newest micro-batch."""
    counts = spark.read.parquet(f"{output_dir}/counts")
    last = counts.agg(F.max("batch_id")).collect()[0][0]
    return counts.where(F.col("batch_id") == last).select("order_status", "n_orders")


def hourly_updates(stream: DataFrame, watermark_delay: str | None = None) -> DataFrame:
    """Per event-time hour and order, the number of distinct files; files
    listed twice count once.

    Without ``watermark_delay`` every row counts however late it is, and the
    state grows with the hours and files seen. With it (e.g. "2 days") rows
    later than the delay are dropped and older hours leave the state."""
    valid = valid_snapshots(stream)
    if watermark_delay:
        valid = valid.withWatermark("event_time", watermark_delay).dropDuplicatesWithinWatermark(["file_name"])
    else:
        valid = valid.dropDuplicates(["file_name"])
    return valid.groupBy(F.window("event_time", "1 hour").alias("w"), ORDER_KEY).agg(
        F.count(F.lit(1)).alias("n_files")
    ).select(F.col("w")["start"].alias("window_start"), ORDER_KEY, "n_files")


def start_hourly_volume_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 10,
    trigger_seconds: float | None = 30.0,
    state_partitions: int | None = None,
    watermark_delay: str | None = None,
):
    """Snapshots and orders per hour of event time; late rows count in their
    own hour (unless a ``watermark_delay`` is given)."""
    writer = (
        hourly_updates(
            read_landing(stream_session(spark, state_partitions), landing_dir, max_files_per_trigger), watermark_delay
        )
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: _write_changes(df, output_dir, bid))
        .option("checkpointLocation", checkpoint_dir)
    )
    return start(writer, trigger_seconds)


def hourly_volume(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per hour window: distinct snapshots and distinct orders."""
    per_order = latest_changes(spark, f"{output_dir}/changes", ["window_start", ORDER_KEY])
    return (
        per_order.groupBy("window_start")
        .agg(F.sum("n_files").cast("bigint").alias("n_snapshots"), F.count(F.lit(1)).alias("n_orders"))
        .select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "n_snapshots",
            "n_orders",
        )
    )


def replay_updates(stream: DataFrame) -> DataFrame:
    """Streaming replay filter: snapshots keyed by a hash of their content
    (every column but file name and arrival), remembered in the state store.

    In update mode each micro-batch gives the snapshots that it holds, with
    their running row count. One never seen before is ``first`` and comes with
    its earliest row. Spark gives all rows of a micro-batch one time, also when
    it runs again, so a snapshot is new when it was first and last seen at once."""
    columns = ["file_name", "arrived_at", ORDER_KEY, EVENT_TIME_TEXT]
    keyed = stream.select(content_key(stream).alias("content_key"), *columns, F.current_timestamp().alias("seen_at"))
    seen = keyed.groupBy("content_key").agg(
        F.min(F.struct("seen_at", "arrived_at", "file_name", ORDER_KEY, EVENT_TIME_TEXT)).alias("head"),
        F.max("seen_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    first = F.col("head")["seen_at"] == F.col("last_seen")
    return seen.select("content_key", first.alias("first"), *[F.when(first, F.col("head")[c]).alias(c) for c in columns], "n_rows")


def start_replay_dedup_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 10,
    trigger_seconds: float | None = 30.0,
    state_partitions: int | None = None,
):
    """Pass each distinct snapshot downstream once (``{output}/changes`` rows
    with ``first``), suppressing copies of a file and content re-sent under
    new names, also across restarts: what was emitted is in the checkpointed
    state, so a batch never rereads earlier output."""
    writer = (
        replay_updates(read_landing(stream_session(spark, state_partitions), landing_dir, max_files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: _write_changes(df, output_dir, bid))
        .option("checkpointLocation", checkpoint_dir)
    )
    return start(writer, trigger_seconds)


def replay_dedup(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every snapshot emitted, with the number of its rows that were not."""
    log = spark.read.parquet(f"{output_dir}/changes")
    emitted = log.where(F.col("first")).select("content_key", "file_name", "arrived_at", ORDER_KEY, EVENT_TIME_TEXT)
    totals = log.groupBy("content_key").agg(F.max("n_rows").alias("n"))
    return emitted.join(totals, "content_key").select(
        "file_name", "arrived_at", ORDER_KEY, EVENT_TIME_TEXT, (F.col("n") - 1).cast("bigint").alias("n_suppressed")
    )
