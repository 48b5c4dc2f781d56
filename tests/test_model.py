"""The eight model tables: grain, keys and links, checked by brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from snapwright.operators.latest import current_snapshots
from snapwright.plans import order_model
from snapwright.plans.dimensions import star_join_of


def _current(spark, tables_dir):
    return current_snapshots(spark.read.parquet(f"{tables_dir}/order_events.parquet"))


def test_grain_of_every_table(spark, medium_dir):
    snaps = _current(spark, medium_dir).cache()
    tables = order_model.build(snaps)
    n_orders = snaps.count()
    n_lines = snaps.select(F.sum(F.coalesce(F.size("list_item_pedi"), F.lit(0)))).first()[0]
    n_ships = snaps.select(F.sum(F.coalesce(F.size("list_envo"), F.lit(0)))).first()[0]
    assert tables["customer"].count() == n_orders
    assert tables["delivery_address"].count() == n_orders
    assert tables["item"].count() == n_lines
    assert tables["order_item"].count() == n_lines
    assert tables["shipment"].count() == n_ships
    assert tables["seller"].count() == tables["seller"].distinct().count()
    assert tables["order_item"].select("order_id", "line_no").distinct().count() == n_lines
    assert tables["shipment"].where(F.col("id").isNull()).count() == 0
    assert tables["shipment"].select("id").distinct().count() == n_ships
    assert tables["item_shipment"].select("id").distinct().count() == tables["item_shipment"].count()
    star = star_join_of(snaps)
    assert star.count() == n_lines


def test_fact_links_match_a_python_walk(spark, small_dir):
    snaps = _current(spark, small_dir)
    fact = {
        (r["order_id"], r["line_no"]): r
        for r in order_model.order_item(snaps).collect()
    }
    item_ship = {r["id"]: r for r in order_model.item_shipment(snaps).collect()}
    for o in snaps.collect():
        shipped = []
        for sp, s in enumerate(o["list_envo"] or []):
            for p, it in enumerate((s and s["list_item_envo"]) or []):
                shipped.append((sp, p, it and it["cod_prod"], s and s["cod_venr"]))
        promos = o["list_prmo"] or []
        for ln, line in enumerate(o["list_item_pedi"] or []):
            row = fact[(o["txt_detl_idt_pedi_pgto"], ln)]
            match = [x for x in shipped if line and x[2] is not None and x[2] == line["cod_vrne_prod"]
                     and x[3] is not None and x[3] == line["idt_venr"]]
            if match:
                linked = item_ship[row["item_shipment_id"]]
                assert (linked["shipment_position"], linked["position"]) == match[0][:2]
                assert linked["order_id"] == o["txt_detl_idt_pedi_pgto"]
            else:
                assert row["item_shipment_id"] is None
            assert row["promotion_id"] == (promos[0]["cod_prmo"] if promos and promos[0] else None)
            assert row["customer_id"] == (o["objt_clie"] and o["objt_clie"]["cod_rfrc_clie"])
            want_id = None if line is None or line["cod_vrne_prod"] is None else o["txt_detl_idt_pedi_pgto"] + line["cod_vrne_prod"]
            assert row["id"] == want_id


def test_keys_do_not_depend_on_partitioning(spark, small_dir):
    snaps = _current(spark, small_dir)
    a = order_model.shipment(snaps).select("order_id", "position", "id")
    b = order_model.shipment(snaps.repartition(7)).select("order_id", "position", "id")
    assert sorted(a.collect()) == sorted(b.collect())


def test_pruned_table_queries_equal_their_builders_over_whole_snapshots(spark, data_root):
    import os

    from snapwright.plans import model_tables

    queries = {
        "customer": model_tables.customer_table,
        "delivery_address": model_tables.delivery_address_table,
        "seller": model_tables.seller_table,
        "item": model_tables.item_table,
        "promotion": model_tables.promotion_table,
        "shipment": model_tables.shipment_table,
        "item_shipment": model_tables.item_shipment_table,
        "order_item": model_tables.order_item_table,
        "order_header": model_tables.order_header_table,
        "line_warehouse": model_tables.line_warehouse_table,
    }
    builders = dict(order_model.BUILDERS, order_header=order_model.order_header, line_warehouse=order_model.line_warehouse)
    for folder in ("sf0.01", "odd"):
        tables_dir = os.path.join(data_root, folder)
        snaps = _current(spark, tables_dir)
        for name, query in queries.items():
            got, want = query(spark, tables_dir), builders[name](snaps)
            assert got.schema == want.schema, name
            assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, (folder, name)
