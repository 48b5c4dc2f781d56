"""What is ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapwright.plans.current import current_orders
from snapwright.plans.snapshots import CURRENT_ORDERS_SQL

#: SKUs of an order that are paired within one row; larger orders are cut up.
CHUNK = 64
#: Pairs that one task counts.
PART_PAIRS = 100_000

# DuckDB reference SQL.
ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
b AS (SELECT DISTINCT txt_detl_idt_pedi_pgto AS o, u.l.cod_vrne_prod AS sku
      FROM cur, LATERAL (SELECT unnest(cur.list_item_pedi) AS l) u WHERE u.l.cod_vrne_prod IS NOT NULL),
n AS (SELECT sku, count(*) AS n FROM b GROUP BY sku),
p AS (SELECT x.sku AS item_id, y.sku AS other_item_id, count(*) AS n_orders FROM b x JOIN b y ON x.o = y.o AND x.sku <> y.sku GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY n_orders DESC, other_item_id) AS position FROM p)
SELECT item_id, CAST(position AS INTEGER) AS position, other_item_id, n_orders, n_orders / n.n AS share
FROM r JOIN n ON n.sku = item_id WHERE position <= 5
"""


def companions(baskets: DataFrame, k: int = 5) -> DataFrame:
    """For each SKU of ``baskets`` (an array column ``skus`` per order), the
    ``k`` SKUs in most orders with it, equal ones by name.

    Counts are summed in every task before they are shuffled, and only the best
    ``k`` of a task go on, so a SKU that sells with everything is never one
    task's work. Large orders are dealt out in blocks of pairs. Baskets are small
    and their pairs are many, so tasks are made by the number of pairs."""
    own = baskets.select(F.array_distinct(F.filter("skus", lambda s: s.isNotNull())).alias("skus")).where(F.size("skus") > 0)
    n_pairs = own.agg(F.sum(F.size("skus").cast("bigint") * F.size("skus"))).first()[0] or 0
    parts = -(-n_pairs // PART_PAIRS) or 1
    chunks = F.transform(F.sequence(F.lit(0), F.size("skus") - 1, F.lit(CHUNK)), lambda at: F.slice("skus", at + 1, F.lit(CHUNK)))
    small = own.where(F.size("skus") <= CHUNK).select(F.col("skus").alias("a"), F.col("skus").alias("b"))
    large = own.where(F.size("skus") > CHUNK).select(chunks.alias("chunks")).select(F.explode("chunks").alias("a"), "chunks")
    blocks = small.unionByName(large.select("a", F.explode("chunks").alias("b"))).repartition(parts, F.xxhash64("a", "b"))
    pairs = blocks.select(F.explode("a").alias("item_id"), "b").select("item_id", F.explode("b").alias("other_item_id"))
    counted = pairs.where("item_id != other_item_id").groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("n_orders"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("n_orders"), "other_item_id"))
    best = counted.withColumn("position", rank).where(F.col("position") <= k)
    orders = own.select(F.explode("skus").alias("item_id")).groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    return best.join(orders, "item_id").select("item_id", "position", "other_item_id", "n_orders", (F.col("n_orders") / F.col("n")).alias("share"))


def items_bought_together(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each SKU, the ``k`` other SKUs most often in the same current order."""
    current = current_orders(spark, tables_dir, [], {"list_item_pedi": ["cod_vrne_prod"]})
    return companions(current.select(F.col("list_item_pedi")["cod_vrne_prod"].alias("skus")), k)
