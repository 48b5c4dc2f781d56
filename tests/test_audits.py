"""Audits find planted violations; catalog registration is idempotent."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snapwright.operators.latest import current_snapshots
from snapwright.plans import declared_model, order_model


def _tables(spark, tables_dir):
    snaps = current_snapshots(spark.read.parquet(f"{tables_dir}/order_events.parquet"))
    return order_model.build(snaps)


def test_foreign_key_audit_finds_a_planted_orphan(spark, small_dir):
    tables = _tables(spark, small_dir)
    clean = {(r["child_table"], r["child_column"]): r["n_orphans"] for r in declared_model.foreign_key_audit(tables).collect()}
    assert clean[("order_item", "delivery_address_id")] == 0
    assert clean[("order_item", "item_shipment_id")] == 0
    assert clean[("item_shipment", "shipment_id")] == 0
    planted = dict(tables)
    planted["order_item"] = tables["order_item"].withColumn(
        "customer_id", F.when(F.col("line_no") == 0, F.lit("no-such-customer")).otherwise(F.col("customer_id"))
    )
    audit = {(r["child_table"], r["child_column"]): r for r in declared_model.foreign_key_audit(planted).collect()}
    n_first_lines = tables["order_item"].where(F.col("line_no") == 0).count()
    assert audit[("order_item", "customer_id")]["n_orphans"] == clean[("order_item", "customer_id")] + n_first_lines


def test_primary_key_audit_counts_duplicates(spark, small_dir):
    tables = _tables(spark, small_dir)
    rows = {r["table_name"]: r for r in declared_model.primary_key_audit(tables).collect()}
    per_id = tables["customer"].groupBy("id").count()
    dup = per_id.where(F.col("id").isNotNull() & (F.col("count") > 1))
    assert rows["customer"]["n_duplicate_keys"] == dup.count()
    assert rows["customer"]["n_rows_in_duplicates"] == (dup.agg(F.sum("count")).first()[0] or 0)
    assert rows["delivery_address"]["n_duplicate_keys"] == 0
    assert rows["customer"]["n_rows"] == tables["customer"].count()


def test_conform_orders_and_types_columns(spark, small_dir):
    tables = _tables(spark, small_dir)
    item = declared_model.conform(tables["item"], declared_model.DECLARED_COLUMNS["item"])
    assert item.columns == [c for c, _ in declared_model.DECLARED_COLUMNS["item"]]
    ship = declared_model.conform(tables["shipment"], declared_model.DECLARED_COLUMNS["shipment"])
    assert ship.where(F.col("substatus_description").isNotNull()).count() == 0


def test_catalog_registration_is_idempotent(spark, small_dir, scratch):
    tables = _tables(spark, small_dir)
    paths = {}
    for name, t in tables.items():
        paths[name] = f"{scratch}/{name}"
        t.write.mode("overwrite").parquet(paths[name])
    spark.sql("CREATE DATABASE IF NOT EXISTS audit_test")
    first = declared_model.registered_tables_report(spark, declared_model.register_model(spark, paths, "audit_test"))
    again = declared_model.registered_tables_report(spark, declared_model.register_model(spark, paths, "audit_test"))
    assert sorted(first.collect()) == sorted(again.collect())
    counts = {r["table_name"]: r["n_rows"] for r in again.collect()}
    assert counts["order_item"] == tables["order_item"].count()
    assert len(spark.catalog.listTables("audit_test")) == 8
    with pytest.raises(ValueError):
        declared_model.register_model(spark, {"item": f"{scratch}/customer"}, "audit_test")
    assert spark.table("audit_test.item").columns == tables["item"].columns


def test_registering_the_same_events_twice_changes_nothing(spark, small_dir):
    first = declared_model.model_catalog_registration(spark, small_dir).collect()
    databases = spark.catalog.listDatabases()
    assert declared_model.model_catalog_registration(spark, small_dir).collect() == first and len(first) == 8
    assert spark.catalog.listDatabases() == databases


def test_audits_count_planted_nulls_and_failed_casts(spark, small_dir):
    tables = _tables(spark, small_dir)
    table, column = declared_model.REQUIRED_COLUMNS[0]
    before = {(r.table_name, r.column_name): r for r in declared_model.not_null_audit(tables).collect()}
    assert len(before) == len(declared_model.REQUIRED_COLUMNS)
    assert all(r.n_nulls == tables[t].where(F.col(c).isNull()).count() for (t, c), r in before.items())
    nothing = dict(tables) | {table: tables[table].withColumn(column, F.lit(None))}
    after = {(r.table_name, r.column_name): r for r in declared_model.not_null_audit(nothing).collect()}
    assert after[table, column].n_nulls == after[table, column].n_rows == tables[table].count()
    # Made-up prices that are no numbers.
    wrong = dict(tables) | {"item": tables["item"].withColumn("price", F.lit("dear"))}
    report = {(r.table_name, r.column_name): r for r in declared_model.conform_report(wrong).collect()}
    assert report["item", "price"].n_failed_casts == report["item", "price"].n_nulls == tables["item"].count()
    assert report["item", "name"].n_failed_casts == 0
