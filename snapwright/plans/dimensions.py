"""Dimensions reduced to one current row per key, and queries that need them.

The model's dimension tables keep one row per order or line (a customer shows
up once per order). Reporting joins need one row per key instead: the row from
the newest order carrying it. Each reduction is a ``max_by`` aggregation, so a
key carried by a third of all orders is pre-reduced on every map task before
its single row crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.plans import order_model
from snapwright.plans.current import current_orders
from snapwright.plans.snapshots import CURRENT_ORDERS_SQL
from snapwright.schema import ORDER_KEY
from snapwright.sources import storage


# DuckDB reference SQL: one row per customer id from its newest order.
CURRENT_CUSTOMER_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
c AS (SELECT objt_clie.cod_rfrc_clie AS id, objt_clie.nom_clie AS name, objt_clie.nom_ende_emai_clie AS email,
             objt_clie.objt_tel_clie.cod_area_tel AS phone_area_code,
             objt_clie.objt_tel_clie.cod_pais_tel AS phone_country_code,
             objt_clie.objt_tel_clie.num_tel_clie AS phone_number, objt_clie.nom_tipo_docm AS document,
             objt_clie.cod_tipo_pess AS type, txt_detl_idt_pedi_pgto AS order_id, event_time AS updated_at
      FROM cur WHERE objt_clie.cod_rfrc_clie IS NOT NULL)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, order_id DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS n_orders
  FROM c) WHERE rn = 1
"""

# DuckDB reference SQL: fact ids carried by more than one row.
ORDER_ITEM_ID_COLLISIONS_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
f AS (SELECT c.txt_detl_idt_pedi_pgto || u.l.cod_vrne_prod AS id, c.txt_detl_idt_pedi_pgto AS order_id
      FROM cur c, LATERAL (SELECT unnest(c.list_item_pedi) AS l) u)
SELECT id, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders FROM f
WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


def current_customer_of(snapshots: DataFrame) -> DataFrame:
    cust = order_model.customer(snapshots).where(F.col("id").isNotNull())
    attrs = ["name", "email", "phone_area_code", "phone_country_code", "phone_number", "document", "type",
             "order_id", "updated_at"]
    return cust.groupBy("id").agg(
        F.max_by(F.struct(*attrs), F.struct("updated_at", "order_id")).alias("c"),
        F.count(F.lit(1)).alias("n_orders"),
    ).select("id", *[F.col("c")[a].alias(a) for a in attrs], "n_orders")


def current_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer id, from its most recently updated order."""
    return current_customer_of(current_orders(spark, tables_dir, ["objt_clie"]))


def _lines(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(
        F.col(ORDER_KEY).alias("order_id"), "event_time", F.posexplode("list_item_pedi").alias("pos", "l")
    )


def current_seller_of(snapshots: DataFrame) -> DataFrame:
    ln = F.col("l")
    return (
        _lines(snapshots)
        .where(ln["idt_venr"].isNotNull())
        .groupBy(ln["idt_venr"].alias("id"))
        .agg(
            F.max_by(F.struct(ln["idt_vrne_venr"].alias("sku_id"), ln["nom_venr"].alias("name")),
                     F.struct("event_time", "order_id", "pos")).alias("s"),
            F.count_distinct(ln["nom_venr"]).alias("n_names"),
        )
        .select("id", F.col("s")["sku_id"].alias("sku_id"), F.col("s")["name"].alias("name"), "n_names")
    )


def current_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per seller id, with SKU and name from its newest line."""
    lines = {"list_item_pedi": ["idt_venr", "idt_vrne_venr", "nom_venr"]}
    return current_seller_of(current_orders(spark, tables_dir, [], lines))


def current_item_of(snapshots: DataFrame) -> DataFrame:
    ln = F.col("l")
    attrs = F.struct(
        ln["nom_prod_orig"].alias("product_name"),
        ln["nom_item"].alias("name"),
        ln["txt_plae_otmz_url_item"].alias("slug"),
        ln["idt_venr"].alias("seller_id"),
        ln["vlr_prec_unit_brut"].alias("unit_price"),
    )
    return (
        _lines(snapshots)
        .where(ln["cod_vrne_prod"].isNotNull())
        .groupBy(ln["cod_vrne_prod"].alias("id"))
        .agg(F.max_by(attrs, F.struct("event_time", "order_id", "pos")).alias("i"), F.count(F.lit(1)).alias("n_lines"))
        .select("id", *[F.col("i")[c].alias(c) for c in ["product_name", "name", "slug", "seller_id", "unit_price"]],
                "n_lines")
    )


def current_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per SKU with product attributes from its newest line."""
    lines = {"list_item_pedi": ["cod_vrne_prod", "nom_prod_orig", "nom_item", "txt_plae_otmz_url_item", "idt_venr",
                                "vlr_prec_unit_brut"]}
    return current_item_of(current_orders(spark, tables_dir, [], lines))


def current_promotion_of(snapshots: DataFrame) -> DataFrame:
    p = F.col("p")
    attrs = F.struct(
        p["nom_prmo"].alias("name"),
        p["nom_tipo_desc"].alias("discount_type"),
        p["vlr_cnfg_desc"].alias("value"),
        p["objt_cupo"]["cod_idef_cupo"].alias("coupon_id"),
    )
    return (
        snapshots.select(F.col(ORDER_KEY).alias("order_id"), "event_time", F.posexplode("list_prmo").alias("pos", "p"))
        .where(p["cod_prmo"].isNotNull())
        .groupBy(p["cod_prmo"].alias("id"))
        .agg(F.max_by(attrs, F.struct("event_time", "order_id", "pos")).alias("a"),
             F.count_distinct("order_id").alias("n_orders"))
        .select("id", *[F.col("a")[c].alias(c) for c in ["name", "discount_type", "value", "coupon_id"]], "n_orders")
    )


def current_promotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per promotion id, from its newest applied element."""
    promos = {"list_prmo": ["cod_prmo", "nom_prmo", "nom_tipo_desc", "vlr_cnfg_desc", "objt_cupo"]}
    return current_promotion_of(current_orders(spark, tables_dir, [], promos))


def order_item_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact ids carried by more than one row, and by how many orders."""
    fact = order_model.order_item(current_orders(spark, tables_dir))
    return (
        fact.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("order_id").alias("n_orders"))
        .where(F.col("n_rows") > 1)
    )


def star_join_of(snapshots: DataFrame) -> DataFrame:
    """Each fact row with its current customer, item, seller and promotion,
    its order's delivery city and the status of the shipment holding its
    shipped item. Address and shipment come from the same snapshot row, so
    only the four reduced dimensions are joined; each has one row per key,
    which keeps the fact's row count."""
    fact = order_model.order_item(snapshots, star_links=True)
    cust = current_customer_of(snapshots).select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer_name"), F.col("email").alias("customer_email")
    )
    item = current_item_of(snapshots).select(F.col("id").alias("item_id"), "product_name")
    sell = current_seller_of(snapshots).select(F.col("id").alias("line_seller_id"), F.col("name").alias("seller_name"))
    promo = current_promotion_of(snapshots).select(
        F.col("id").alias("promotion_id"), F.col("name").alias("promotion_name")
    )
    return (
        fact.select("order_id", "line_no", "customer_id", "item_id", "promotion_id", "line_seller_id",
                    "delivery_city", "shipment_status")
        .join(cust, "customer_id", "left")
        .join(item, "item_id", "left")
        .join(sell, "line_seller_id", "left")
        .join(promo, "promotion_id", "left")
        .select("order_id", "line_no", "customer_name", "customer_email", "product_name", "seller_name",
                "promotion_name", "delivery_city", "shipment_status")
    )


def model_star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows joined to their current dimensions, keeping the row count.

    The fact and the four dimensions all derive from the current snapshots,
    which are written once to a work folder, so the events are reduced once
    instead of once per branch."""
    folder = storage.new_folder(spark, "current-orders")
    storage.write_parquet(current_orders(spark, tables_dir), folder)
    return star_join_of(spark.read.parquet(folder))
