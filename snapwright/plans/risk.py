"""Cancellation risk: learn from each order's first snapshot the probability
that the order ends canceled, with Spark ML gradient-boosted trees (training runs on the executors).

Label: the current snapshot's payment status is 'CANCELED'. Features come only
from the first valid snapshot: store, client application, customer type and
state (one-hot), the customer's cancellation rate among training orders
(smoothed towards the overall rate), number of lines, stated total and
whether promotions were applied. Orders whose id ends in 0, 1 or 2 are held
out and scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.functions.ordering import SNAPSHOT_ORDER
from snapwright.operators.latest import current_snapshots, latest_per_key, valid_snapshots
from snapwright.schema import ORDER_KEY
from snapwright.sources import storage
from snapwright.sources.tables import order_events

CATEGORICAL = ["store", "client_app", "customer_type", "state"]
#: Parts of the training orders for the customers' rates.
FOLDS = 5
NUMERIC = ["n_lines", "total", "has_promotion", "customer_rate"]


def category(c: F.Column) -> F.Column:
    """A category value; null and empty text become one placeholder level."""
    return F.when(c.isNull() | (c == ""), F.lit("(none)")).otherwise(c)


def first_snapshots(events: DataFrame) -> DataFrame:
    """The least valid snapshot of every order."""
    return latest_per_key(valid_snapshots(events), ORDER_KEY, [F.col(c).asc_nulls_first() for c in SNAPSHOT_ORDER])


def order_features(events: DataFrame) -> DataFrame:
    first = first_snapshots(events).select(
        F.col(ORDER_KEY).alias("order_id"),
        category(F.col("idt_loja")).alias("store"),
        category(F.col("cod_idef_clie")).alias("client_app"),
        category(F.col("objt_clie")["cod_tipo_pess"]).alias("customer_type"),
        category(F.col("objt_ende_entg_pedi")["sig_uf"]).alias("state"),
        F.col("objt_clie")["cod_rfrc_clie"].alias("customer_id"),
        F.coalesce(F.size("list_item_pedi"), F.lit(0)).cast("double").alias("n_lines"),
        F.coalesce(F.col("objt_des_rsum")["vlr_totl_pedi"], F.lit(0.0)).alias("total"),
        F.when(F.size(F.coalesce(F.col("list_prmo"), F.array())) > 0, 1.0).otherwise(0.0).alias("has_promotion"),
    )
    labels = current_snapshots(events).select(
        F.col(ORDER_KEY).alias("order_id"),
        F.when(F.col("stat_pgto").eqNullSafe(F.lit("CANCELED")), 1).otherwise(0).cast("int").alias("label"),
    )
    return first.join(labels, "order_id").withColumn(
        "held_out", F.substring(F.col("order_id"), -1, 1).isin("0", "1", "2")
    )


def _with_customer_rate(rows: DataFrame, prior_weight: float = 5.0) -> DataFrame:
    """Smoothed cancellation rate of the customer's other training orders. They
    are dealt into folds, and an order to learn from sees only other folds, so
    its rate doesn't tell its own label."""
    rows = rows.withColumn("fold", F.when(~F.col("held_out"), F.pmod(F.xxhash64("order_id"), F.lit(FOLDS))).otherwise(-1))
    train = rows.where(~F.col("held_out"))
    overall = train.agg(F.avg("label")).first()[0] or 0.0
    per_fold = train.groupBy("customer_id", "fold").agg(F.sum("label").alias("k"), F.count(F.lit(1)).alias("m"))
    per_customer = per_fold.groupBy("customer_id").agg(F.sum("k").alias("all_k"), F.sum("m").alias("all_m"))
    seen = rows.join(per_customer, "customer_id", "left").join(per_fold, ["customer_id", "fold"], "left")
    k, m = (F.coalesce(f"all_{c}", F.lit(0)) - F.coalesce(c, F.lit(0)) for c in ("k", "m"))
    return seen.withColumn("customer_rate", ((k + F.lit(prior_weight * overall)) / (m + F.lit(prior_weight))).cast("double"))


def cancellation_risk(events: DataFrame) -> DataFrame:
    spark = events.sparkSession
    folder = storage.new_folder(spark, "risk-features")  # written once; every step of the training reads them
    storage.write_parquet(order_features(events), f"{folder}/orders")
    storage.write_parquet(_with_customer_rate(spark.read.parquet(f"{folder}/orders")), f"{folder}/rated")
    rows = spark.read.parquet(f"{folder}/rated")
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = Pipeline(
        stages=[*indexers, encoder, assembler,
                GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=3, seed=7)]
    ).fit(rows.where(~F.col("held_out")))
    scored = model.transform(rows.where(F.col("held_out")))
    return scored.select("order_id", "label", vector_to_array("probability")[1].alias("probability"))


def cancellation_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out orders with their label and predicted cancellation probability."""
    return cancellation_risk(order_events(spark, tables_dir))

