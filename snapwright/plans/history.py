"""Change feeds and histories built from full snapshots.

Snapshots are full copies, so every history here compares each snapshot with
its predecessor in the snapshot order (``operators.sequence``), after removing
copies of the same content (``distinct_snapshots``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from snapwright.functions.ordering import SNAPSHOT_ORDER
from snapwright.operators.latest import current_snapshots, distinct_snapshots, valid_snapshots
from snapwright.operators.sequence import number_rows, with_neighbours
from snapwright.schema import EVENT_TIME_TEXT, ORDER_KEY, VERSION, event_fields
from snapwright.sources.tables import order_events

# Fulfilment stages of an order status, after upper-casing and dropping a
# leading 'PARTIALLY-'; other values have no stage.
STATUS_STAGES = {"PRE-ORDER": 0, "PAID": 1, "IN-PROCESSING": 2, "BILLED": 3, "SENT": 4, "DELIVERED": 5}

# Event fields that change on every snapshot and so say nothing about content.
CHANGE_IGNORED = (EVENT_TIME_TEXT, VERSION, "cod_aces_tokn")


# DuckDB reference SQL: valid snapshots with copies removed (``d``), as the
# start of a WITH clause shared by the history references below.
ORDERED_DISTINCT_SNAPSHOTS_SQL = """
WITH v AS (
  SELECT *,
    CASE WHEN regexp_full_match(dat_atui,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN TRY_CAST(dat_atui AS TIMESTAMPTZ) END AS event_time,
    CASE WHEN regexp_full_match(num_ulti_vers_sist, '[+-]?[0-9]{1,38}')
         THEN CAST(num_ulti_vers_sist AS HUGEINT) END AS version_number
  FROM order_events),
d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY txt_detl_idt_pedi_pgto, dat_atui, dat_hor_tran, num_ulti_vers_sist, cod_aces_tokn,
                     cod_idef_clie, idt_loja, stat_pgto, stat_pedi, objt_sub_stat_pedi, list_desc_item_pedi,
                     objt_clie, objt_ende_entg_pedi, objt_des_rsum, list_item_pedi, list_envo, list_prmo
        ORDER BY file_name, arrived_at) AS copy_no
    FROM v WHERE txt_detl_idt_pedi_pgto IS NOT NULL AND event_time IS NOT NULL) WHERE copy_no = 1)"""

# DuckDB reference SQL: status change log with plain per-order windows.
ORDER_STATUS_HISTORY_SQL = ORDERED_DISTINCT_SNAPSHOTS_SQL + """,
s AS (
  SELECT *, lag(stat_pedi) OVER w AS prev_status, row_number() OVER w AS pos
  FROM d WINDOW w AS (PARTITION BY txt_detl_idt_pedi_pgto
                      ORDER BY event_time, version_number NULLS FIRST, arrived_at, file_name)),
c AS (SELECT * FROM s WHERE pos = 1 OR prev_status IS DISTINCT FROM stat_pedi)
SELECT txt_detl_idt_pedi_pgto,
       CAST(row_number() OVER (PARTITION BY txt_detl_idt_pedi_pgto
                               ORDER BY event_time, version_number NULLS FIRST, arrived_at, file_name) AS INTEGER) AS seq,
       event_time AS changed_at, CASE WHEN pos = 1 THEN NULL ELSE prev_status END AS from_status,
       stat_pedi AS to_status, file_name
FROM c
"""

# DuckDB reference SQL: validity interval of every distinct snapshot.
ORDER_VERSION_INTERVALS_SQL = ORDERED_DISTINCT_SNAPSHOTS_SQL + """
SELECT txt_detl_idt_pedi_pgto, file_name, event_time AS valid_from,
       lead(event_time) OVER w AS valid_to, stat_pedi, lead(file_name) OVER w IS NULL AS is_current
FROM d WINDOW w AS (PARTITION BY txt_detl_idt_pedi_pgto
                    ORDER BY event_time, version_number NULLS FIRST, arrived_at, file_name)
"""

# DuckDB reference SQL: neighbouring snapshots whose time and version disagree.
VERSION_TIME_CONFLICTS_SQL = ORDERED_DISTINCT_SNAPSHOTS_SQL + """,
p AS (
  SELECT txt_detl_idt_pedi_pgto, file_name AS file_name_b, event_time AS tb, version_number AS vb,
         lag(file_name) OVER w AS file_name_a, lag(event_time) OVER w AS ta, lag(version_number) OVER w AS va
  FROM d WINDOW w AS (PARTITION BY txt_detl_idt_pedi_pgto
                      ORDER BY event_time, version_number NULLS FIRST, arrived_at, file_name))
SELECT * FROM (
  SELECT txt_detl_idt_pedi_pgto, file_name_a, file_name_b,
         CASE WHEN ta = tb AND va <> vb THEN 'same_time'
              WHEN va = vb AND ta <> tb THEN 'same_version'
              WHEN vb < va THEN 'version_down' END AS kind
  FROM p WHERE file_name_a IS NOT NULL AND va IS NOT NULL AND vb IS NOT NULL)
WHERE kind IS NOT NULL
"""


def _changed(a, b):
    return ~a.eqNullSafe(b)


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of an order's status, in snapshot order."""
    snaps = with_neighbours(
        distinct_snapshots(order_events(spark, tables_dir), keep=["stat_pedi"]), [ORDER_KEY], SNAPSHOT_ORDER,
        ["stat_pedi"],
    )
    changes = snaps.where(~F.col("prev_has") | _changed(F.col("stat_pedi"), F.col("prev_stat_pedi")))
    numbered = number_rows(changes, [ORDER_KEY], SNAPSHOT_ORDER, "seq")
    return numbered.select(
        ORDER_KEY,
        "seq",
        F.col("event_time").alias("changed_at"),
        F.when(F.col("prev_has"), F.col("prev_stat_pedi")).alias("from_status"),
        F.col("stat_pedi").alias("to_status"),
        "file_name",
    )


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each snapshot with a predecessor: the top-level parts that changed."""
    events = order_events(spark, tables_dir)
    compared = sorted(c for c in event_fields() if c not in CHANGE_IGNORED and c != ORDER_KEY)
    nested = [c for c in compared if isinstance(events.schema[c].dataType, (StructType, ArrayType))]
    plain = [c for c in compared if c not in nested]
    snaps = with_neighbours(
        distinct_snapshots(events, keep=plain, compare=nested), [ORDER_KEY], SNAPSHOT_ORDER, ["file_name", *compared]
    ).where(F.col("prev_has"))
    flags = [F.when(_changed(F.col(c), F.col(f"prev_{c}")), F.lit(c)) for c in compared]
    return snaps.select(
        ORDER_KEY,
        "file_name",
        F.col("prev_file_name").alias("previous_file_name"),
        F.array_compact(F.array(*flags)).alias("changed"),
    )


def status_stage(status) -> F.Column:
    s = F.upper(status)
    s = F.regexp_replace(s, "^PARTIALLY-", "")
    stage = F.lit(None).cast("int")
    for name, value in STATUS_STAGES.items():
        stage = F.when(s == name, F.lit(value)).otherwise(stage)
    return stage


def status_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots whose status moves backwards in the fulfilment sequence."""
    staged = (
        distinct_snapshots(order_events(spark, tables_dir), keep=["stat_pedi"])
        .withColumn("stage", status_stage(F.col("stat_pedi")))
        .where(F.col("stage").isNotNull())
    )
    snaps = with_neighbours(staged, [ORDER_KEY], SNAPSHOT_ORDER, ["stage", "stat_pedi"])
    return snaps.where(F.col("prev_has") & (F.col("stage") < F.col("prev_stage"))).select(
        ORDER_KEY,
        "file_name",
        F.col("event_time").alias("at"),
        F.col("prev_stat_pedi").alias("from_status"),
        F.col("stat_pedi").alias("to_status"),
    )


def customer_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slowly changing customer history: each change of name, email, document
    or phone across all snapshots of the customer's orders."""
    c = F.col("objt_clie")
    rows = valid_snapshots(order_events(spark, tables_dir)).select(
        c["cod_rfrc_clie"].alias("customer_id"),
        "event_time",
        F.col(ORDER_KEY).alias("order_id"),
        "version_number",
        "arrived_at",
        "file_name",
        c["nom_clie"].alias("name"),
        c["nom_ende_emai_clie"].alias("email"),
        c["nom_tipo_docm"].alias("document"),
        c["objt_tel_clie"]["num_tel_clie"].alias("phone_number"),
    ).where(F.col("customer_id").isNotNull())
    attrs = ["name", "email", "document", "phone_number"]
    order = ["event_time", "order_id", "version_number", "arrived_at", "file_name"]
    snaps = with_neighbours(rows, ["customer_id"], order, attrs)
    changed = F.lit(False)
    for a in attrs:
        changed = changed | _changed(F.col(a), F.col(f"prev_{a}"))
    return snaps.where(~F.col("prev_has") | changed).select(
        "customer_id", F.col("event_time").alias("valid_from"), *attrs, "order_id", "file_name"
    )


def version_time_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring snapshots whose time and version disagree."""
    snaps = with_neighbours(
        distinct_snapshots(order_events(spark, tables_dir), keep=[]),
        [ORDER_KEY],
        SNAPSHOT_ORDER,
        ["file_name", "event_time", "version_number"],
    )
    a_t, b_t = F.col("prev_event_time"), F.col("event_time")
    a_v, b_v = F.col("prev_version_number"), F.col("version_number")
    kind = (
        F.when((a_t == b_t) & (a_v != b_v), F.lit("same_time"))
        .when((a_v == b_v) & (a_t != b_t), F.lit("same_version"))
        .when(b_v < a_v, F.lit("version_down"))
    )
    return (
        snaps.where(F.col("prev_has") & a_v.isNotNull() & b_v.isNotNull())
        .select(ORDER_KEY, F.col("prev_file_name").alias("file_name_a"), F.col("file_name").alias("file_name_b"),
                kind.alias("kind"))
        .where(F.col("kind").isNotNull())
    )


def order_version_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct snapshot with the event-time interval it was current."""
    snaps = with_neighbours(
        distinct_snapshots(order_events(spark, tables_dir), keep=["stat_pedi"]),
        [ORDER_KEY],
        SNAPSHOT_ORDER,
        ["event_time"],
        previous=False,
        following=True,
    )
    return snaps.select(
        ORDER_KEY,
        "file_name",
        F.col("event_time").alias("valid_from"),
        F.col("next_event_time").alias("valid_to"),
        "stat_pedi",
        (~F.col("next_has")).alias("is_current"),
    )


def shipment_status_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First event time each shipment was seen billed, sent and delivered."""
    ships = valid_snapshots(order_events(spark, tables_dir)).select(
        F.col(ORDER_KEY).alias("order_id"), "event_time", "file_name", F.explode("list_envo").alias("s")
    )
    ships = ships.where(F.col("s")["cod_tipo_entg"].isNotNull()).select(
        "order_id",
        F.col("s")["cod_tipo_entg"].alias("shipment_id"),
        F.col("s")["cod_venr"].alias("seller"),
        F.col("s")["nom_stat_entg"].alias("status"),
        "event_time",
        "file_name",
    )

    def first_seen(status: str):
        return F.min(F.when(F.col("status") == status, F.col("event_time")))

    return ships.groupBy("order_id", "shipment_id").agg(
        F.max_by("seller", F.struct("event_time", "file_name")).alias("seller_id"),
        first_seen("BILLED").alias("billed_at"),
        first_seen("SENT").alias("sent_at"),
        first_seen("DELIVERED").alias("delivered_at"),
    )


def removed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines (SKU and seller) seen in an earlier snapshot of an order but
    missing from its current snapshot."""
    events = order_events(spark, tables_dir)

    def identities(snaps: DataFrame) -> DataFrame:
        ln = F.explode("list_item_pedi").alias("l")
        return (
            snaps.select(F.col(ORDER_KEY).alias("order_id"), "event_time", ln)
            .select("order_id", "event_time", F.col("l")["cod_vrne_prod"].alias("sku"),
                    F.col("l")["idt_venr"].alias("seller_id"))
            .where(F.col("sku").isNotNull() & F.col("seller_id").isNotNull())
        )

    seen = identities(valid_snapshots(events)).groupBy("order_id", "sku", "seller_id").agg(
        F.max("event_time").alias("last_seen_at")
    )
    current = identities(current_snapshots(events)).select("order_id", "sku", "seller_id")
    return seen.join(current, ["order_id", "sku", "seller_id"], "left_anti")


def order_line_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each order line: the lines of each distinct snapshot,
    valid from that snapshot's event time until the order's next snapshot
    (null for the current one), a slowly changing view of the fact's lines."""
    snaps = with_neighbours(
        distinct_snapshots(order_events(spark, tables_dir), keep=["list_item_pedi"]),
        [ORDER_KEY],
        SNAPSHOT_ORDER,
        ["event_time"],
        previous=False,
        following=True,
    )
    ln = F.col("line")
    return snaps.select(
        F.col(ORDER_KEY).alias("order_id"),
        "file_name",
        F.col("event_time").alias("valid_from"),
        F.col("next_event_time").alias("valid_to"),
        (~F.col("next_has")).alias("is_current"),
        F.posexplode("list_item_pedi").alias("line_no", "line"),
    ).select(
        "order_id",
        "line_no",
        ln["cod_vrne_prod"].alias("sku"),
        ln["idt_venr"].alias("seller_id"),
        ln["qtd_item_pedi"].alias("quantity"),
        ln["vlr_prod"].alias("price"),
        "valid_from",
        "valid_to",
        "is_current",
        "file_name",
    )
