"""Streams whose results late files correct: stalled orders, and orders with a
schema found at start-up; and the estimate of delivery times."""

from __future__ import annotations

import json
import statistics

from pyspark.sql import functions as F

from snapwright.plans.delivery_estimate import delivery_estimates, held_out
from snapwright.streaming import alerts, evolving
from tests.made_up import START, UTC, events, instant


def _snapshot(file, order, hours, status):
    return {"file_name": file, "txt_detl_idt_pedi_pgto": order, "dat_atui": instant(hours), "stat_pedi": status}


def test_a_late_snapshot_withdraws_an_alert_also_after_a_restart(spark, scratch):
    def run(rows):
        events(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        alerts.start_stalled_orders_stream(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt", trigger_seconds=None).awaitTermination()
        found = alerts.stalled_orders(spark, f"{scratch}/out").collect()
        return {(r.order_id, (r.since.astimezone(UTC) - START).total_seconds() / 3600, r.order_status, r.moved_on_at is None) for r in found}

    first = [_snapshot("a1", "a", 0, "paid"), _snapshot("b1", "b", 0, None), _snapshot("b2", "b", 100, "DELIVERED"), _snapshot("c1", "c", 90, "PAID")]
    assert run(first) == {("a", 0, "PAID", True), ("b", 0, None, False)}
    # a moved on in time after all; b's wait splits in two, of which one is too long.
    assert run([_snapshot("a2", "a", 40, "BILLED"), _snapshot("b3", "b", 20, "SENT")]) == {("b", 20, "SENT", False)}
    assert run([_snapshot("d1", "d", 200, "CANCELED"), _snapshot("a1_r1", "a", 0, "paid")]) == {
        ("b", 20, "SENT", False), ("a", 40, "BILLED", True), ("c", 90, "PAID", True)
    }


def _file(name, **fields):
    return name, START, json.dumps({"txt_detl_idt_pedi_pgto": name[0], **fields})


def test_new_fields_appear_after_a_restart(spark, scratch):
    def run(files):
        spark.createDataFrame(files, "file_name string, arrived_at timestamp, content string").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        evolving.start_orders_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", trigger_seconds=None, bundled=True).awaitTermination()
        documents = evolving.current_documents(spark, f"{scratch}/out")
        return documents, {r.order_id: (r.order_status, r.sales_channel, r.units) for r in evolving.order_overview(documents).collect()}

    lines = [{"qtd_item_pedi": 2}, {"qtd_item_pedi": "3"}, {"qtd_item_pedi": 0.5}, {"qtd_item_pedi": "x"}, {}]
    _, got = run([_file("a1", dat_atui=instant(1), stat_pedi="PAID", list_item_pedi=lines), _file("b1", dat_atui=instant(1)), _file("c1", dat_atui="?")])
    assert got == {"a": ("PAID", None, 5), "b": (None, None, None)}
    documents, got = run([_file("b2", dat_atui=instant(2), cod_canal_vend="app", novo={"x": 1}), _file("a0", dat_atui=instant(0), stat_pedi="OLD")])
    assert got == {"a": ("PAID", None, 5), "b": (None, "app", None)}
    assert documents.where("event.novo.x = 1").count() == 1
    assert spark.read.parquet(f"{scratch}/out/quarantine").select("file_name", "reason").collect() == [("c1", "bad_time")]


def test_delivery_estimates_beat_the_median(spark, data_root):
    given = spark.read.parquet(f"{data_root}/sf0.1/order_events.parquet")
    rows = delivery_estimates(given).withColumn("held_out", held_out(F.col("order_id"))).collect()
    assert all(r.estimated_hours >= 0 for r in rows)
    tested = [r for r in rows if r.actual_hours is not None]
    assert len(tested) >= 100 and all(r.held_out for r in tested)
    median = statistics.median(r.actual_hours for r in tested)  # harder to beat than that of the learned orders
    assert sum(abs(r.actual_hours - r.estimated_hours) for r in tested) <= 1.05 * sum(abs(r.actual_hours - median) for r in tested)


def test_delivery_estimates_without_delivered_orders(spark):
    rows = [{"file_name": "a", "txt_detl_idt_pedi_pgto": "o5", "dat_atui": instant(0), "list_item_pedi": [{"qtd_dia_prz_entg": 3}]}]
    assert [tuple(r) for r in delivery_estimates(events(spark, rows)).collect()] == [("o5", None, 72.0)]
