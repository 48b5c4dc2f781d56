"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from snapwright.operators.latest import current_snapshots
from snapwright.plans import dimensions, history, logistics, model_tables, order_model, snapshots

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def exchanges(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.M))


QUERIES = [
    snapshots.latest_snapshot_per_order,
    snapshots.duplicate_snapshot_report,
    history.order_status_history,
    history.snapshot_changes,
    logistics.line_shipment_reconciliation,
    dimensions.current_item,
    model_tables.order_item_table,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_query_plans(spark, small_dir, query):
    plan = plan_of(query(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_current_snapshot_limits_rows_before_and_after_its_shuffle(spark, small_dir):
    plan = plan_of(current_snapshots(spark.read.parquet(f"{small_dir}/order_events.parquet")))
    assert "WindowGroupLimit" in plan and ", Partial" in plan and ", Final" in plan
    assert exchanges(plan) == 1


def test_order_grain_builders_do_not_shuffle(spark, small_dir, scratch):
    current_snapshots(spark.read.parquet(f"{small_dir}/order_events.parquet")).write.parquet(f"{scratch}/cur")
    snaps = spark.read.parquet(f"{scratch}/cur")
    for name, builder in order_model.BUILDERS.items():
        plan = plan_of(builder(snaps))
        assert (exchanges(plan) > 0) == (name == "seller"), name


def test_fact_does_not_read_invoice_documents(spark, small_dir):
    plan = plan_of(model_tables.order_item_table(spark, small_dir))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("txt_xml_oper" not in line and "objt_ende_entg_pedi" not in line for line in read)
