"""The declared order model and audits of the written tables against it.

Parquet tables do not enforce primary keys, required columns or foreign keys,
so each declared rule becomes a Spark job that counts its violations.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.plans import order_model
from snapwright.plans.current import current_orders
from snapwright.sources import storage
from snapwright.sources.tables import order_events

# Declared columns of the eight tables, in declared order. Keys derived from
# content are text; warehouse ids are a list; event dates are instants.
DECLARED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "customer": [
        ("id", "string"), ("name", "string"), ("email", "string"), ("phone_area_code", "string"),
        ("phone_country_code", "string"), ("phone_number", "string"), ("document", "string"), ("type", "string"),
    ],
    "delivery_address": [
        ("id", "string"), ("receiver_name", "string"), ("street", "string"), ("city", "string"),
        ("short_state", "string"), ("state", "string"), ("number", "string"), ("zip_code", "string"),
        ("country_code", "string"), ("complement", "string"), ("neighborhood", "string"),
    ],
    "seller": [("id", "string"), ("sku_id", "string"), ("name", "string")],
    "item": [
        ("id", "string"), ("product_name", "string"), ("product_slug", "string"), ("name", "string"),
        ("slug", "string"), ("thumbnail", "string"), ("warehouse_id", "array<string>"), ("seller_id", "string"),
        ("price", "double"), ("original_price", "double"), ("unit_price", "double"),
        ("unit_original_price", "double"), ("price_discount", "double"), ("unit_financial_discount", "double"),
        ("unit_reversl_value", "double"),
    ],
    "promotion": [
        ("id", "string"), ("name", "string"), ("discount_type", "string"), ("coupon_id", "string"),
        ("coupon_type", "string"), ("coupon_code", "string"), ("value", "double"), ("value_applied", "double"),
    ],
    "shipment": [
        ("id", "string"), ("substatus_code", "string"), ("substatus_reason", "string"),
        ("substatus_description", "string"), ("status", "string"), ("seller_id", "string"),
        ("billing_number", "string"), ("billing_serial", "string"), ("billing_xml_content", "string"),
        ("billing_issue_date", "string"), ("tracking_send_date", "string"), ("tracking_protocol", "string"),
        ("tracking_carrier", "string"), ("tracking_delivery_method", "string"), ("delivered_date", "string"),
    ],
    "item_shipment": [
        ("id", "string"), ("item_id", "string"), ("shipment_id", "string"), ("seller_id", "string"),
        ("substatus_code", "string"), ("substatus_reason", "string"), ("created_at", "string"),
        ("updated_at", "string"), ("quantity", "bigint"), ("status", "string"),
    ],
    "order_item": [
        ("id", "string"), ("order_id", "string"), ("item_id", "string"), ("offer_id", "string"),
        ("shipping_cost", "double"), ("shipping_discount", "double"), ("final_shipping_cost", "double"),
        ("estimated_exact_date_iso", "string"), ("item_quantity", "bigint"), ("delivery_method_name", "string"),
        ("estimated_business_days", "bigint"), ("logistics_provider_name", "string"), ("store_id", "string"),
        ("client_id", "string"), ("payment_status", "string"), ("summary_items", "double"),
        ("summary_total", "double"), ("summary_total_price_discount", "double"),
        ("summary_total_shipping_cost", "double"), ("summary_total_shipping_discount", "double"),
        ("summary_max_shipping_time", "double"), ("summary_orders_discount", "double"),
        ("summary_final_price", "double"), ("verify_token", "string"), ("created_at", "timestamp"),
        ("updated_at", "timestamp"), ("delivery_address_id", "string"), ("item_shipment_id", "string"),
        ("customer_id", "string"), ("promotion_id", "string"),
    ],
}

# Declared required columns (table, column).
REQUIRED_COLUMNS = [
    ("item", "warehouse_id"),
    ("item", "seller_id"),
    ("shipment", "seller_id"),
    ("item_shipment", "item_id"),
    ("item_shipment", "shipment_id"),
    ("order_item", "item_id"),
    ("order_item", "delivery_address_id"),
    ("order_item", "item_shipment_id"),
    ("order_item", "customer_id"),
]

# Declared foreign keys that can be checked: (child table, child column, parent table).
FOREIGN_KEYS = [
    ("item", "seller_id", "seller"),
    ("shipment", "seller_id", "seller"),
    ("item_shipment", "seller_id", "seller"),
    ("item_shipment", "item_id", "item"),
    ("order_item", "item_id", "item"),
    ("item_shipment", "shipment_id", "shipment"),
    ("order_item", "delivery_address_id", "delivery_address"),
    ("order_item", "customer_id", "customer"),
    ("order_item", "promotion_id", "promotion"),
    ("order_item", "item_shipment_id", "item_shipment"),
]


def conform(table: DataFrame, declared: list[tuple[str, str]]) -> DataFrame:
    """Declared columns in declared order and types; failed casts become null
    and absent columns typed nulls."""
    cols = []
    for name, dtype in declared:
        if name in table.columns:
            cols.append(F.col(name).try_cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return table.select(*cols)


def conform_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared column: whether it was present, rows, nulls after
    conforming and values whose cast failed."""
    parts = []
    for table_name, declared in DECLARED_COLUMNS.items():
        t = tables[table_name]
        aggs = []
        for pos, (name, dtype) in enumerate(declared, start=1):
            present = name in t.columns
            after = F.col(name).try_cast(dtype) if present else F.lit(None).cast(dtype)
            failed = F.count_if(F.col(name).isNotNull() & after.isNull()) if present else F.lit(0).cast("bigint")
            aggs.append(
                F.struct(
                    F.lit(pos).alias("ordinal"),
                    F.lit(name).alias("column_name"),
                    F.lit(dtype).alias("declared_type"),
                    F.lit(present).alias("present"),
                    F.count_if(after.isNull()).alias("n_nulls"),
                    failed.alias("n_failed_casts"),
                )
            )
        parts.append(
            t.agg(F.count(F.lit(1)).alias("n_rows"), F.array(*aggs).alias("c")).select(
                F.lit(table_name).alias("table_name"), "n_rows", F.inline("c")
            )
        )
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "ordinal", "column_name", "declared_type", "present", "n_rows", "n_nulls", "n_failed_casts"
    )


def primary_key_audit(tables: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """Per table: rows, null keys, keys on more than one row and their rows."""
    parts = []
    for name in order_model.MODEL_TABLES:
        per_key = tables[name].groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        dup = F.col(key).isNotNull() & (F.col("n") > 1)
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null_keys"),
                F.count_if(dup).alias("n_duplicate_keys"),
                F.coalesce(F.sum(F.when(dup, F.col("n"))), F.lit(0)).cast("bigint").alias("n_rows_in_duplicates"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def not_null_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and nulls of every declared required column."""
    parts = []
    for t in dict.fromkeys(t for t, _ in REQUIRED_COLUMNS):  # one scan for all columns of a table
        nulls = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("n_nulls")) for x, c in REQUIRED_COLUMNS if x == t]
        counted = tables[t].agg(F.count(F.lit(1)).alias("n_rows"), F.array(*nulls).alias("c")).select("n_rows", F.inline("c"))
        parts.append(counted.select(F.lit(t).alias("table_name"), "column_name", "n_rows", "n_nulls"))
    return reduce(DataFrame.unionByName, parts)


def foreign_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared foreign key: non-null child values and those with no parent."""
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        # Counted first, so a value on a great many rows is one row of the join.
        values = tables[child].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        parents = tables[parent].where(F.col("id").isNotNull()).select(F.col("id").alias("v")).distinct()
        parents = parents.withColumn("found", F.lit(True))
        parts.append(
            values.join(parents, "v", "left")
            .agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("n_checked"),
                F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("n"))), F.lit(0)).alias("n_orphans"),
            )
            .select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "n_checked",
                "n_orphans",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def model_from_events(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The eight tables over the current snapshots, which are written once to
    a work folder so the eight builders read them instead of recomputing them."""
    folder = storage.new_folder(spark, "current-orders")
    storage.write_parquet(current_orders(spark, tables_dir), folder)
    return order_model.build(spark.read.parquet(folder))


def model_conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the eight tables conform to the declared columns and types."""
    return conform_report(model_from_events(spark, tables_dir))


def model_primary_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model table: rows, null ids, ids on more than one row and their rows."""
    return primary_key_audit(model_from_events(spark, tables_dir))


def model_not_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and nulls of every declared required column of the model tables."""
    return not_null_audit(model_from_events(spark, tables_dir))


def model_foreign_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared foreign key: non-null child values and those with no parent row."""
    return foreign_key_audit(model_from_events(spark, tables_dir))


def _location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def _same_path(a: str | None, b: str) -> bool:
    return a is not None and a.removeprefix("file:").rstrip("/") == b.removeprefix("file:").rstrip("/")


def register_model(spark: SparkSession, table_paths: dict[str, str], database: str = "order_model") -> list[str]:
    """Register written tables under their names in ``database``, which is
    created if it is missing. A table that is registered over the same files
    already stays as it is, so a second run changes nothing. A name that belongs
    to other files is an error, and nothing is registered then."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    new = {f"{database}.{name}": path for name, path in table_paths.items() if not spark.catalog.tableExists(f"{database}.{name}")}
    for name, path in table_paths.items():
        if f"{database}.{name}" not in new and not _same_path(_location(spark, f"{database}.{name}"), path):
            raise ValueError(f"{database}.{name} is a table over other files")
    for full, path in new.items():
        spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")
    return [f"{database}.{name}" for name in table_paths]


def registered_tables_report(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows and columns of each registered table, read back through its name."""
    parts = [
        spark.table(n).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(n.split(".")[-1]).alias("table_name"), "n_rows", F.lit(len(spark.table(n).columns)).alias("n_columns")
        )
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def model_catalog_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the eight tables, register them by name, report them through the
    catalog. Each version of the events has a folder and a database of its own,
    named after it; one that is complete is neither written nor registered again."""
    seen = order_events(spark, tables_dir).select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_modification_time").alias("t"))
    files = sorted(map(str, seen.distinct().collect()))
    version = hashlib.sha256("\n".join(files).encode()).hexdigest()[:16]
    folder = f"{storage.work_root(spark)}/model-{version}"
    paths = {name: f"{folder}/{name}" for name in order_model.MODEL_TABLES}
    missing = [name for name, path in paths.items() if not storage.is_complete(spark, path)]
    tables = model_from_events(spark, tables_dir) if missing else {}
    for name in missing:
        storage.write_parquet(tables[name], paths[name])
    return registered_tables_report(spark, register_model(spark, paths, f"order_model_{version}"))
