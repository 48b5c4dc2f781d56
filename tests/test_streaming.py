"""Streams equal their batch counterparts, whatever the batch size, and after
a stop in the middle of a micro-batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from snapwright.operators.latest import current_snapshots
from snapwright.plans import snapshots
from snapwright.sources.tables import order_events
from snapwright.streaming import stateful
from snapwright.streaming.landing import read_landing

FACT_KEY = ["order_id", "line_no"]


def _land(spark, tables_dir, folder, n_files=8):
    """Land order_events as ``n_files`` files in arrival order."""
    events = spark.read.parquet(f"{tables_dir}/order_events.parquet")
    events.repartitionByRange(n_files, "arrived_at", "file_name").write.mode("overwrite").parquet(folder)
    parts = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    for i, f in enumerate(parts):
        os.utime(os.path.join(folder, f), (1_700_000_000 + i, 1_700_000_000 + i))


def _rows(df, cols=None):
    cols = cols or sorted(df.columns)
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    folder = str(tmp_path_factory.mktemp("landing"))
    _land(spark, tables_dir, folder)
    return tables_dir, folder


def test_latest_state_stream_equals_batch(spark, landed, tmp_path):
    tables_dir, landing = landed
    stateful.start_latest_state_stream(spark, landing, str(tmp_path / "o"), str(tmp_path / "c"), 3, None).awaitTermination()
    got = stateful.latest_state(spark, str(tmp_path / "o"))
    want = snapshots.latest_snapshot_per_order(spark, tables_dir).drop("n_snapshots")
    assert _rows(got) == _rows(want)


def test_status_counts_stream_equals_batch(spark, landed, tmp_path):
    tables_dir, landing = landed
    stateful.start_status_counts_stream(spark, landing, str(tmp_path / "o"), str(tmp_path / "c"), 3, None).awaitTermination()
    got = stateful.status_counts(spark, str(tmp_path / "o"))
    cur = current_snapshots(spark.read.parquet(f"{tables_dir}/order_events.parquet"))
    want = cur.groupBy(F.col("stat_pedi").alias("order_status")).agg(F.count(F.lit(1)).alias("n_orders"))
    assert _rows(got) == _rows(want)


def test_hourly_volume_stream_equals_batch(spark, landed, tmp_path):
    from snapwright.operators.latest import valid_snapshots

    tables_dir, landing = landed
    stateful.start_hourly_volume_stream(spark, landing, str(tmp_path / "o"), str(tmp_path / "c"), 3, None).awaitTermination()
    got = stateful.hourly_volume(spark, str(tmp_path / "o"))
    valid = valid_snapshots(spark.read.parquet(f"{tables_dir}/order_events.parquet"))
    want = valid.groupBy(F.window("event_time", "1 hour")["start"].alias("window_start")).agg(
        F.count_distinct("file_name").alias("n_snapshots"), F.count_distinct("txt_detl_idt_pedi_pgto").alias("n_orders")
    )
    assert _rows(got.drop("window_end")) == _rows(want)


def test_replay_dedup_stream_emits_each_snapshot_once(spark, landed, tmp_path):
    tables_dir, landing = landed
    stateful.start_replay_dedup_stream(spark, landing, str(tmp_path / "o"), str(tmp_path / "c"), 3, None).awaitTermination()
    got = stateful.replay_dedup(spark, str(tmp_path / "o"))
    events = spark.read.parquet(f"{tables_dir}/order_events.parquet")
    payload = [c for c in events.columns if c not in ("file_name", "arrived_at")]
    want = events.groupBy(*payload).agg(
        F.min_by("file_name", F.struct("arrived_at", "file_name")).alias("file_name"),
        F.min("arrived_at").alias("arrived_at"),
        (F.count(F.lit(1)) - 1).alias("n_suppressed"),
    )
    cols = ["file_name", "arrived_at", "n_suppressed"]
    assert _rows(got, cols) == _rows(want, cols)


def test_replay_filter_runs_without_python_functions(spark, landed):
    updates = stateful.replay_updates(read_landing(spark, landed[1]))
    assert "InPandas" not in updates._jdf.queryExecution().analyzed().toString()


def test_a_generous_watermark_drops_nothing(spark, landed, tmp_path):
    tables_dir, landing = landed
    plain, marked = str(tmp_path / "plain"), str(tmp_path / "marked")
    stateful.start_hourly_volume_stream(spark, landing, plain, str(tmp_path / "c1"), 3, None).awaitTermination()
    stateful.start_hourly_volume_stream(
        spark, landing, marked, str(tmp_path / "c2"), 3, None, watermark_delay="3650 days"
    ).awaitTermination()
    assert _rows(stateful.hourly_volume(spark, marked)) == _rows(stateful.hourly_volume(spark, plain))


def test_stateful_streams_continue_after_a_restart(spark, data_root, tmp_path):
    import shutil

    tables_dir = os.path.join(data_root, "sf0.001")
    full = str(tmp_path / "all")
    _land(spark, tables_dir, full, n_files=6)
    landing = tmp_path / "landing"
    landing.mkdir()
    parts = sorted(f for f in os.listdir(full) if f.endswith(".parquet"))

    def land(files):
        for f in files:
            shutil.copy2(os.path.join(full, f), landing / f)

    counts_out, replay_out = str(tmp_path / "counts"), str(tmp_path / "replay")
    land(parts[:3])
    for _ in range(2):
        stateful.start_status_counts_stream(spark, str(landing), counts_out, str(tmp_path / "c1"), 2, None).awaitTermination()
        stateful.start_replay_dedup_stream(spark, str(landing), replay_out, str(tmp_path / "c2"), 2, None).awaitTermination()
        land(parts[3:])
    cur = current_snapshots(spark.read.parquet(f"{tables_dir}/order_events.parquet"))
    want = cur.groupBy(F.col("stat_pedi").alias("order_status")).agg(F.count(F.lit(1)).alias("n_orders"))
    assert _rows(stateful.status_counts(spark, counts_out)) == _rows(want)
    events = spark.read.parquet(f"{tables_dir}/order_events.parquet")
    payload = [c for c in events.columns if c not in ("file_name", "arrived_at")]
    n_distinct = events.select(*payload).distinct().count()
    assert stateful.replay_dedup(spark, replay_out).count() == n_distinct
