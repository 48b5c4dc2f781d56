"""Data handed on to others: change sets for a warehouse, and an event history
without personal data."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.operators.changes import change_set
from snapwright.operators.upsert import candidates, read_state_or_empty, state_snapshots, upsert
from snapwright.plans.model_build import ORDER_MODEL_BATCH_BUILD_SQL
from snapwright.plans.model_tables import fact_sql
from snapwright.plans.order_model import order_item
from snapwright.schema import ORDER_KEY, STATE_COLUMNS
from snapwright.sources import storage
from snapwright.sources.tables import order_events, table_path

FACT_KEY = ["order_id", "line_no"]

# DuckDB reference SQL: the keys at which the fact over the stored snapshots and
# the fact of the batch build differ.
_STORED_FACT_SQL = fact_sql("SELECT event.*, dat_atui AS event_time FROM order_state")
ORDER_ITEM_CHANGE_SET_SQL = f"""
WITH o AS ({_STORED_FACT_SQL}), n AS ({ORDER_MODEL_BATCH_BUILD_SQL}),
j AS (SELECT o, n FROM o FULL OUTER JOIN n ON o.order_id = n.order_id AND o.line_no = n.line_no WHERE o IS DISTINCT FROM n)
SELECT coalesce(n.order_id, o.order_id) AS order_id, coalesce(n.line_no, o.line_no) AS line_no,
       CASE WHEN o.order_id IS NULL THEN 'insert' WHEN n.order_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       CASE WHEN n.order_id IS NULL THEN o.item_id ELSE n.item_id END AS item_id,
       CASE WHEN n.order_id IS NULL THEN o.item_quantity ELSE n.item_quantity END AS item_quantity,
       CASE WHEN n.order_id IS NULL THEN o.payment_status ELSE n.payment_status END AS payment_status,
       CASE WHEN n.order_id IS NULL THEN o.order_status ELSE n.order_status END AS order_status,
       CASE WHEN n.order_id IS NULL THEN o.updated_at ELSE n.updated_at END AS updated_at
FROM j
"""


def fact_changes(spark: SparkSession, events: DataFrame, state_path: str | None) -> DataFrame:
    """The fact rows that ``events`` insert, update or delete against the stored
    state. Only orders whose stored snapshot gives way are compared; their new
    snapshots are written once to a work folder."""
    base = read_state_or_empty(spark, state_path)
    folder = storage.new_folder(spark, "changed-orders")
    storage.write_parquet(upsert(base, candidates(events)).where("source = 'events'").select(*STATE_COLUMNS), folder)
    changed = spark.read.parquet(folder)
    before = base.join(changed.select(ORDER_KEY), ORDER_KEY, "left_semi")
    return change_set(order_item(state_snapshots(before)), order_item(state_snapshots(changed)), FACT_KEY)


def order_item_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the changes of the fact with all its columns; what changed, in short."""
    folder = storage.new_folder(spark, "fact-changes")
    storage.write_parquet(fact_changes(spark, order_events(spark, tables_dir), table_path(tables_dir, "order_state")), folder)
    return spark.read.parquet(folder).select(*FACT_KEY, "change", "item_id", "item_quantity", "payment_status", "order_status", "updated_at")


#: Personal fields of an event; those of list elements are named by their path.
PERSONAL = {
    "cod_aces_tokn": [],
    "objt_clie": ["nom_clie", "nom_ende_emai_clie", "nom_tipo_docm", "objt_tel_clie"],
    "objt_ende_entg_pedi": ["nom_pess", "nom_logr_ende_entg", "num_logr_ende_entg", "nom_cmpl_ende_entg", "nom_bair_ende_entg", "cod_cep"],
    "list_envo": ["objt_carg_fatm.txt_xml_oper"],
}
CUSTOMER_ID = "cod_rfrc_clie"


def keyed_hash(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text under ``secret`` as hexadecimal text; null for
    null. Without the secret it can be neither computed nor checked. The secret
    shows up in query plans, so don't log those."""
    key = secret.encode()
    key = hashlib.sha256(key).digest() if len(key) > 64 else key
    inner, outer = (F.lit(bytes(b ^ pad for b in key.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def _without(value: Column, fields: list[str]) -> Column:
    for field in fields:
        value = value.withField(field, F.lit(None))
    return value


def without_personal_data(events: DataFrame, secret: str) -> DataFrame:
    """``events`` in their nested shape, one row per file, with personal fields
    null and the customer's id replaced by a keyed hash of it, so that a
    customer's orders can still be told apart from others."""
    kinds = dict(events.dtypes)

    def clean(name: str) -> Column:
        column, fields = F.col(name), PERSONAL.get(name)
        if fields is None:
            return column
        if kinds[name].startswith("array"):
            column = F.transform(column, lambda x: _without(x, fields))
        elif fields:
            column = _without(column, fields)
            if name == "objt_clie":
                column = column.withField(CUSTOMER_ID, keyed_hash(column[CUSTOMER_ID], secret))
        else:
            column = F.lit(None)
        return column.cast(events.schema[name].dataType).alias(name)

    return events.dropDuplicates(["file_name"]).select(*map(clean, events.columns))


def order_events_without_personal_data(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Write the whole event history without personal data; its main columns.
    Without a ``secret`` a random one is used, so keys of two runs differ."""
    folder = storage.new_folder(spark, "shared-events")
    storage.write_parquet(without_personal_data(order_events(spark, tables_dir), secret or secrets.token_hex(32)), folder)
    return spark.read.parquet(folder).select(
        "file_name",
        F.col(ORDER_KEY).alias("order_id"),
        "dat_atui",
        F.col("objt_clie")[CUSTOMER_ID].alias("customer_key"),
        F.col("objt_clie")["cod_tipo_pess"].alias("person_type"),
        F.col("objt_ende_entg_pedi")["sig_uf"].alias("state_code"),
        F.col("idt_loja").alias("store_id"),
        F.col("stat_pgto").alias("payment_status"),
        F.col("stat_pedi").alias("order_status"),
        F.col("objt_des_rsum")["vlr_totl_pedi"].alias("total"),
    )
