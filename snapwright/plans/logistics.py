"""Fulfilment reports over the shipments of current snapshots, and
consistency checks between an order's lines, shipments and totals.

Per-order values (lead times, line totals) are computed inside the order's row
with higher-order functions, so those reports never shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.functions.time import hours_between, parse_instant
from snapwright.operators.nested import count_elements
from snapwright.plans.current import current_orders
from snapwright.plans.snapshots import CURRENT_ORDERS_SQL, instant_sql
from snapwright.schema import ORDER_KEY


# DuckDB reference SQL: delivered current orders without any shipment.
DELIVERED_WITHOUT_SHIPMENT_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL})
SELECT txt_detl_idt_pedi_pgto AS order_id, CAST(coalesce(len(list_item_pedi), 0) AS INTEGER) AS n_lines,
       event_time AS updated_at
FROM cur WHERE stat_pedi = 'DELIVERED' AND coalesce(len(list_envo), 0) = 0
"""

# DuckDB reference SQL: per carrier, shipments and dispatch-to-delivery hours.
CARRIER_DELIVERY_TIMES_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
s AS (SELECT u.s AS s FROM cur c, LATERAL (SELECT unnest(c.list_envo) AS s) u),
h AS (SELECT s.objt_des_stat_rtmt.nom_trtd AS carrier,
             (epoch_us({instant_sql("s.dat_emis_cpvt")}) - epoch_us({instant_sql("s.objt_des_stat_rtmt.dat_envo_rtmt")}))
               / 3600000000.0 AS hours
      FROM s WHERE s.objt_des_stat_rtmt.nom_trtd IS NOT NULL)
SELECT carrier, count(*) AS n_shipments, count(hours) AS n_delivered, avg(hours) AS avg_hours, max(hours) AS max_hours
FROM h GROUP BY 1
"""


# DuckDB reference SQL: per seller, shipments, deliveries and invoice-to-delivery hours.
SELLER_SHIPPING_PERFORMANCE_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
s AS (SELECT u.s AS s FROM cur c, LATERAL (SELECT unnest(c.list_envo) AS s) u)
SELECT s.cod_venr AS seller_id, count(*) AS n_shipments,
       count(*) FILTER (WHERE s.nom_stat_entg = 'DELIVERED') AS n_delivered,
       count(*) FILTER (WHERE s.nom_stat_entg IN ('SENT', 'DELIVERED') AND s.objt_des_stat_rtmt IS NULL)
         AS n_missing_tracking,
       avg((epoch_us({instant_sql("s.dat_emis_cpvt")}) - epoch_us({instant_sql("s.objt_carg_fatm.dat_emis_nail")}))
           / 3600000000.0) AS avg_hours_to_deliver
FROM s WHERE s.cod_venr IS NOT NULL GROUP BY 1
"""


# DuckDB reference SQL: current orders whose stated total misses their lines.
ORDER_TOTAL_RECONCILIATION_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
t AS (
  SELECT c.txt_detl_idt_pedi_pgto AS order_id, c.objt_des_rsum.vlr_totl_pedi AS stated_total,
         coalesce(sum(coalesce(u.l.vlr_prod, 0) + coalesce(u.l.vlr_totl_fret, 0)), 0) AS lines_total,
         CAST(coalesce(len(c.list_item_pedi), 0) AS INTEGER) AS n_lines
  FROM cur c LEFT JOIN LATERAL (SELECT unnest(c.list_item_pedi) AS l) u ON true
  WHERE c.objt_des_rsum.vlr_totl_pedi IS NOT NULL GROUP BY 1, 2, 4)
SELECT order_id, stated_total, lines_total, stated_total - lines_total AS difference, n_lines
FROM t WHERE round(abs(stated_total - lines_total), 6) > 0.01
"""

# DuckDB reference SQL: ordered against shipped quantity per order, SKU and seller.
LINE_SHIPMENT_RECONCILIATION_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
shipped_orders AS (SELECT * FROM cur WHERE len(list_envo) > 0),
o AS (SELECT c.txt_detl_idt_pedi_pgto AS order_id, u.l.cod_vrne_prod AS sku, u.l.idt_venr AS seller_id,
             u.l.qtd_item_pedi AS o, NULL::BIGINT AS s
      FROM shipped_orders c, LATERAL (SELECT unnest(c.list_item_pedi) AS l) u),
e AS (SELECT c.txt_detl_idt_pedi_pgto AS order_id, u.e AS e
      FROM shipped_orders c, LATERAL (SELECT unnest(c.list_envo) AS e) u),
s AS (SELECT e.order_id, i.i.cod_prod AS sku, e.e.cod_venr AS seller_id, NULL::BIGINT AS o, i.i.qtd_prod AS s
      FROM e, LATERAL (SELECT unnest(e.e.list_item_envo) AS i) i),
g AS (SELECT order_id, sku, seller_id, coalesce(sum(o), 0) AS ordered, coalesce(sum(s), 0) AS shipped
      FROM (SELECT * FROM o UNION ALL SELECT * FROM s)
      WHERE sku IS NOT NULL AND seller_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM g WHERE ordered <> shipped
"""


def _shipments(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(F.col(ORDER_KEY).alias("order_id"), F.explode("list_envo").alias("s"))


def order_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from creation to first invoice, first dispatch and last delivery
    (only once every shipment is delivered) of each shipped current order."""
    ships = F.col("list_envo")
    invoiced = F.array_min(F.transform(ships, lambda s: parse_instant(s["objt_carg_fatm"]["dat_emis_nail"])))
    sent = F.array_min(F.transform(ships, lambda s: parse_instant(s["objt_des_stat_rtmt"]["dat_envo_rtmt"])))
    delivered_each = F.transform(ships, lambda s: parse_instant(s["dat_emis_cpvt"]))
    delivered = F.when(F.forall(delivered_each, lambda d: d.isNotNull()), F.array_max(delivered_each))
    rows = (
        current_orders(
            spark, tables_dir, ["dat_hor_tran"], {"list_envo": ["objt_carg_fatm", "objt_des_stat_rtmt", "dat_emis_cpvt"]}
        )
        .where(F.size(ships) > 0)
        .select(
            F.col(ORDER_KEY).alias("order_id"),
            parse_instant("dat_hor_tran").alias("created_at"),
            invoiced.alias("invoiced_at"),
            sent.alias("sent_at"),
            delivered.alias("delivered_at"),
        )
    )
    return rows.select(
        "*",
        hours_between("created_at", "invoiced_at").alias("hours_to_invoice"),
        hours_between("created_at", "sent_at").alias("hours_to_send"),
        hours_between("created_at", "delivered_at").alias("hours_to_deliver"),
    )


def seller_shipping_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller: shipments, deliveries, missing tracking and mean hours from
    invoice to delivery."""
    s = F.col("s")
    status = s["nom_stat_entg"]
    hours = hours_between(parse_instant(s["objt_carg_fatm"]["dat_emis_nail"]), parse_instant(s["dat_emis_cpvt"]))
    return (
        _shipments(current_orders(
            spark, tables_dir, [],
            {"list_envo": ["cod_venr", "nom_stat_entg", "objt_des_stat_rtmt", "objt_carg_fatm", "dat_emis_cpvt"]},
        ))
        .where(s["cod_venr"].isNotNull())
        .groupBy(s["cod_venr"].alias("seller_id"))
        .agg(
            F.count(F.lit(1)).alias("n_shipments"),
            F.count_if(status == "DELIVERED").alias("n_delivered"),
            F.count_if(status.isin("SENT", "DELIVERED") & s["objt_des_stat_rtmt"].isNull()).alias(
                "n_missing_tracking"
            ),
            F.avg(hours).alias("avg_hours_to_deliver"),
        )
    )


def dispatch_to_delivery_hours(shipments: DataFrame) -> DataFrame:
    """Carrier and dispatch-to-delivery hours (null unless both dates are
    valid) of every shipment that names a carrier."""
    s = F.col("s")
    trk = s["objt_des_stat_rtmt"]
    return shipments.where(trk["nom_trtd"].isNotNull()).select(
        trk["nom_trtd"].alias("carrier"),
        hours_between(parse_instant(trk["dat_envo_rtmt"]), parse_instant(s["dat_emis_cpvt"])).alias("hours"),
    )


def carrier_delivery_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: shipments handled and mean and maximum dispatch-to-delivery hours."""
    return (
        dispatch_to_delivery_hours(
            _shipments(current_orders(spark, tables_dir, [], {"list_envo": ["objt_des_stat_rtmt", "dat_emis_cpvt"]}))
        )
        .groupBy("carrier")
        .agg(
            F.count(F.lit(1)).alias("n_shipments"),
            F.count("hours").alias("n_delivered"),
            F.avg("hours").alias("avg_hours"),
            F.max("hours").alias("max_hours"),
        )
    )


def line_shipment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered against shipped quantity per order, SKU and seller, for shipped
    current orders; lists lines shipped short, over or not at all."""
    shipped_orders = current_orders(
        spark, tables_dir, [],
        {"list_item_pedi": ["cod_vrne_prod", "idt_venr", "qtd_item_pedi"], "list_envo": ["cod_venr", "list_item_envo"]},
    ).where(F.size("list_envo") > 0)
    ordered = shipped_orders.select(
        F.col(ORDER_KEY).alias("order_id"), F.explode("list_item_pedi").alias("l")
    ).select(
        "order_id",
        F.col("l")["cod_vrne_prod"].alias("sku"),
        F.col("l")["idt_venr"].alias("seller_id"),
        F.col("l")["qtd_item_pedi"].alias("o"),
        F.lit(None).cast("bigint").alias("s"),
    )
    shipped = (
        shipped_orders.select(F.col(ORDER_KEY).alias("order_id"), F.explode("list_envo").alias("e"))
        .select("order_id", F.col("e")["cod_venr"].alias("seller_id"), F.explode(F.col("e")["list_item_envo"]).alias("i"))
        .select(
            "order_id",
            F.col("i")["cod_prod"].alias("sku"),
            "seller_id",
            F.lit(None).cast("bigint").alias("o"),
            F.col("i")["qtd_prod"].alias("s"),
        )
    )
    both = ordered.unionByName(shipped).where(F.col("sku").isNotNull() & F.col("seller_id").isNotNull())
    return (
        both.groupBy("order_id", "sku", "seller_id")
        .agg(
            F.coalesce(F.sum("o"), F.lit(0)).cast("bigint").alias("ordered"),
            F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("shipped"),
        )
        .where(F.col("ordered") != F.col("shipped"))
    )


def order_total_reconciliation(spark: SparkSession, tables_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Current orders whose stated total differs from their lines' prices plus
    final shipping costs by more than ``tolerance``. Differences are compared to
    six decimals, so that 100.01 and 100.00 differ by 0.01 and not by more."""
    lines_total = F.aggregate(
        F.coalesce(F.col("list_item_pedi"), F.array()),
        F.lit(0.0),
        lambda acc, x: acc + F.coalesce(x["vlr_prod"], F.lit(0.0)) + F.coalesce(x["vlr_totl_fret"], F.lit(0.0)),
    )
    stated = F.col("objt_des_rsum")["vlr_totl_pedi"]
    rows = (
        current_orders(
            spark, tables_dir, [],
            {"objt_des_rsum": ["vlr_totl_pedi"], "list_item_pedi": ["vlr_prod", "vlr_totl_fret"]},
        )
        .where(stated.isNotNull())
        .select(
            F.col(ORDER_KEY).alias("order_id"),
            stated.alias("stated_total"),
            lines_total.alias("lines_total"),
            count_elements("list_item_pedi").alias("n_lines"),
        )
    )
    return rows.where(F.round(F.abs(F.col("stated_total") - F.col("lines_total")), 6) > tolerance).select(
        "order_id",
        "stated_total",
        "lines_total",
        (F.col("stated_total") - F.col("lines_total")).alias("difference"),
        "n_lines",
    )


def delivered_without_shipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders said to be delivered that hold no shipment."""
    return (
        current_orders(
            spark, tables_dir, ["stat_pedi"], {"list_envo": ["cod_tipo_entg"], "list_item_pedi": ["cod_vrne_prod"]}
        )
        .where((F.col("stat_pedi") == "DELIVERED") & (F.coalesce(F.size("list_envo"), F.lit(0)) <= 0))
        .select(
            F.col(ORDER_KEY).alias("order_id"),
            count_elements("list_item_pedi").alias("n_lines"),
            F.col("event_time").alias("updated_at"),
        )
    )
