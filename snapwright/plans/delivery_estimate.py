"""How long an order takes to be delivered, learned from delivered orders.

A robust regression (Huber loss) follows the bulk of the orders instead of the
few that take weeks, and is then shifted so that half of the learned orders took
longer than it says. Only the first snapshot of an order is looked at, which is
all there is when a customer asks.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.functions.time import parse_instant
from snapwright.operators.latest import current_snapshots
from snapwright.operators.nested import slim
from snapwright.plans.current import ORDERING_COLUMNS
from snapwright.plans.risk import category, first_snapshots
from snapwright.schema import ORDER_KEY
from snapwright.sources import storage
from snapwright.sources.tables import order_events

CATEGORICAL = ["store", "state", "method", "provider"]
NUMERIC = ["promised_days", "n_lines", "n_sellers"]


def _features(events: DataFrame) -> DataFrame:
    lines = F.coalesce("list_item_pedi", F.array().cast(events.schema["list_item_pedi"].dataType))
    slowest = F.array_max(F.transform(lines, lambda x: F.struct(x["qtd_dia_prz_entg"].alias("days"), x["des_moda_entg_item"].alias("method"), x["nom_oped_empr"].alias("provider"))))
    return first_snapshots(events).select(
        F.col(ORDER_KEY).alias("order_id"),
        category(F.col("idt_loja")).alias("store"),
        category(F.col("objt_ende_entg_pedi")["sig_uf"]).alias("state"),
        category(slowest["method"]).alias("method"),
        category(slowest["provider"]).alias("provider"),
        F.coalesce(slowest["days"], F.lit(0)).cast("double").alias("promised_days"),
        F.size(lines).cast("double").alias("n_lines"),
        F.size(F.array_distinct(lines["idt_venr"])).cast("double").alias("n_sellers"),
    )


def _outcomes(events: DataFrame) -> DataFrame:
    """Delivered orders with their hours, and those under way without."""
    delivered = F.transform(F.coalesce("list_envo", F.array().cast(events.schema["list_envo"].dataType)), lambda s: parse_instant(s["dat_emis_cpvt"]))
    done = (F.size(delivered) > 0) & F.forall(delivered, lambda t: t.isNotNull())
    hours = (F.unix_micros(F.array_max(delivered)) - F.unix_micros(parse_instant("dat_hor_tran"))) / 3.6e9
    under_way = ~done & ~F.col("stat_pgto").eqNullSafe(F.lit("CANCELED"))
    return (
        current_snapshots(events)
        .select(F.col(ORDER_KEY).alias("order_id"), F.when(done, hours).alias("actual_hours"), under_way.alias("under_way"))
        .where(F.col("under_way") | F.col("actual_hours").isNotNull())
    )


def held_out(order_id: Column) -> Column:
    return F.substring(order_id, -1, 1).isin("0", "1", "2")


def delivery_estimates(events: DataFrame) -> DataFrame:
    """Estimated hours from creation to the last delivery, for orders under way
    and for the delivered ones whose id ends in 0, 1 or 2, which are kept from
    learning to measure the estimate. Without any order to learn from, an
    estimate is the promised time."""
    spark = events.sparkSession
    folder = storage.new_folder(spark, "delivery-times")
    storage.write_parquet(_outcomes(events).join(_features(events), "order_id"), folder)
    rows = spark.read.parquet(folder)
    learned = rows.where(~F.col("under_way") & ~held_out(F.col("order_id")))
    asked = rows.where(F.col("under_way") | held_out(F.col("order_id")))
    if learned.isEmpty():
        return asked.select("order_id", "actual_hours", (F.col("promised_days") * 24).alias("estimated_hours"))
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    regression = LinearRegression(labelCol="actual_hours", loss="huber", regParam=0.1, predictionCol="estimate")
    model = Pipeline(stages=[indexer, encoder, assembler, regression]).fit(learned)
    shift = model.transform(learned).agg(F.percentile_approx(F.col("actual_hours") - F.col("estimate"), 0.5)).first()[0]
    return model.transform(asked).select("order_id", "actual_hours", F.greatest(F.col("estimate") + shift, F.lit(0.0)).alias("estimated_hours"))


def delivery_time_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated delivery times of held-out and open orders."""
    fields = {
        "list_item_pedi": ["qtd_dia_prz_entg", "des_moda_entg_item", "nom_oped_empr", "idt_venr"],
        "list_envo": ["dat_emis_cpvt"],
        "objt_ende_entg_pedi": ["sig_uf"],
    }
    return delivery_estimates(slim(order_events(spark, tables_dir), [*ORDERING_COLUMNS, "idt_loja", "stat_pgto", "dat_hor_tran"], fields))
