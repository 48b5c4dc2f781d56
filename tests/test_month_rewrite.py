"""The month-partitioned model: stops, losing snapshots and user-defined tables."""

from __future__ import annotations

import os

import pytest

from snapwright.plans import order_model
from snapwright.plans.month_rewrite import MonthPartitionedModel, month_rewrite
from tests.made_up import events, instant


def rows(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=str)


def order(file, key, hours, created=0.0, version="1", **more):
    return {"file_name": file, "txt_detl_idt_pedi_pgto": key, "dat_atui": instant(hours), "dat_hor_tran": instant(created), "num_ulti_vers_sist": version, **more}


LINE = [{"cod_vrne_prod": "sku"}]


def files_of(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet") and "_commits" not in d}


def test_losing_and_repeated_snapshots_leave_all_files_alone(spark, scratch):
    model = MonthPartitionedModel(spark, scratch)
    model.initialize(None)
    model.apply(events(spark, [order("a", "o1", 5), order("b", "o2", 5, created=1000)]))
    before = files_of(scratch)
    assert model.apply(events(spark, [order("old", "o1", 4), order("b", "o2", 5, created=1000)])) == []
    assert files_of(scratch) == before
    assert model.apply(events(spark, [order("new", "o2", 6, created=1000)])) == ["2024-04"]
    assert {f for f in before if "2024-03" in f} <= files_of(scratch)


def test_equal_times_give_one_result_in_any_order_of_batches(spark, scratch):
    tied = [order("a", "o1", 5, stat_pedi="A"), order("c", "o1", 5, stat_pedi="C"), order("b", "o1", 5, stat_pedi="B")]
    for name, batches in (("x", tied), ("y", tied[::-1])):
        model = MonthPartitionedModel(spark, f"{scratch}/{name}")
        model.initialize(None)
        for row in batches:
            model.apply(events(spark, [row]))
        assert [r.event.stat_pedi for r in model.state().collect()] == ["C"]


@pytest.mark.parametrize("name", ["order_item", "../x", "a b", ""])
def test_names_of_user_tables(name):
    with pytest.raises(ValueError):
        order_model.definitions({name: order_model.invoice})


def test_shipments_with_one_code_have_their_own_ids(spark):
    ships = [{"cod_tipo_entg": c, "list_item_envo": [{"cod_prod": "p"}]} for c in ("x", "x", None, "y", "x")]
    snaps = events(spark, [order("a", "o1", 1, list_envo=ships, list_item_pedi=LINE)]).selectExpr("*", "timestamp'2024-03-01' AS event_time")
    tables = order_model.build(snaps)
    ids = [r.id for r in tables["shipment"].orderBy("position").collect()]
    assert len(set(ids)) == 5
    assert [r.shipment_id for r in tables["item_shipment"].orderBy("shipment_position").collect()] == ids
    alone = order_model.shipment(events(spark, [order("a", "o1", 1, list_envo=ships[:1])]).selectExpr("*", "timestamp'2024-03-01' AS event_time"))
    assert alone.first().id == ids[0]


def test_each_arrival_month_reads_its_own_events_only(spark, scratch, monkeypatch):
    read = []
    monkeypatch.setattr(MonthPartitionedModel, "initialize", lambda *_: None)
    monkeypatch.setattr(MonthPartitionedModel, "apply", lambda _, events, number: read.append((number, events.collect(), events.inputFiles())))
    events = spark.sql("SELECT concat('f', m) AS file_name, make_timestamp(2024, m, 15, 0, 0, 0) AS arrived_at FROM (SELECT explode(array(3, 1, 2)) AS m)")
    month_rewrite(spark, events, None, scratch)
    assert [(number, [r.file_name for r in rows]) for number, rows, _ in read] == [(0, ["f1"]), (1, ["f2"]), (2, ["f3"])]
    assert all(files and all(f"arrival_month=2024-0{number + 1}/" in f for f in files) for number, _, files in read)
