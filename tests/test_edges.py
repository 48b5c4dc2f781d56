"""Empty inputs (no state, empty batches, tables without rows) and values at a limit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from snapwright.plans import logistics
from snapwright.plans.month_rewrite import MonthPartitionedModel


def test_month_model_from_nothing_through_an_empty_batch(spark, small_dir, scratch):
    events = spark.read.parquet(f"{small_dir}/order_events.parquet")
    model = MonthPartitionedModel(spark, scratch)
    model.initialize(None)
    assert model.table("promotion").count() == 0 and model.table("seller").count() == 0
    assert model.apply(events.limit(0)) == []
    assert model.apply(events)
    assert model.table("order_item").count() > 0


@pytest.mark.parametrize("stated, n_found", [(100.01, 0), (99.99, 0), (100.02, 1)])
def test_order_total_may_differ_by_one_cent(spark, small_dir, scratch, stated, n_found):
    orders = spark.read.parquet(f"{small_dir}/order_events.parquet")
    one = orders.where("objt_des_rsum is not null and size(list_item_pedi) > 0 and txt_detl_idt_pedi_pgto is not null").limit(1)
    # Made-up amounts: one line of 100.00 without shipping costs.
    line = F.col("list_item_pedi")[0].withField("vlr_prod", F.lit(100.0)).withField("vlr_totl_fret", F.lit(0.0))
    total = F.col("objt_des_rsum").withField("vlr_totl_pedi", F.lit(stated))
    one.withColumns({"list_item_pedi": F.array(line), "objt_des_rsum": total}).write.parquet(f"{scratch}/order_events.parquet")
    assert logistics.order_total_reconciliation(spark, scratch).count() == n_found
