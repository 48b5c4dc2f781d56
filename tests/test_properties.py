"""Order and batching of the input never change the result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snapwright.operators.latest import current_snapshots

COLS = ["txt_detl_idt_pedi_pgto", "file_name", "event_time"]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_current_snapshots_ignore_input_order_and_partitioning(spark, data_root, seed):
    events = spark.read.parquet(f"{data_root}/odd/order_events.parquet")
    want = _rows(current_snapshots(events), COLS)
    shuffled = events.orderBy(F.rand(seed)).repartition(7 + seed)
    assert _rows(current_snapshots(shuffled), COLS) == want
