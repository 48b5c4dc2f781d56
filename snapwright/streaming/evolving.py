"""Current orders from raw landing files with a schema found at start-up.

When the stream starts, the schema of all files present is inferred and stored
beside its output, joined with the one stored before. The stream keeps each
order's current document as it was written, and readers take it apart by the
stored schema. So a field that producers add shows up after the next start, also
for documents that came before it, without a change of code.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapwright.functions.ordering import SNAPSHOT_ORDER, version_number
from snapwright.functions.time import parse_instant
from snapwright.operators.latest import latest_per_key
from snapwright.schema import EVENT_TIME_TEXT, ORDER_KEY, VERSION
from snapwright.sources import storage
from snapwright.sources.json_files import BOM, infer_schema, parse_files, rejected_of
from snapwright.streaming.json_stream import landing_files
from snapwright.streaming.landing import start

#: Fields that the order of snapshots reads; they are text whatever was inferred.
NEEDED = (ORDER_KEY, EVENT_TIME_TEXT, VERSION)


def joined_schema(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that values of both types fit, as inference would find it."""
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        others = {f.name: f.dataType for f in b.fields}
        both = [T.StructField(f.name, joined_schema(f.dataType, others.pop(f.name, f.dataType))) for f in a.fields]
        return T.StructType(both + [T.StructField(name, kind) for name, kind in others.items()])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(joined_schema(a.elementType, b.elementType))
    if a == b:
        return a
    numbers = (T.LongType, T.DoubleType)
    return T.DoubleType() if isinstance(a, numbers) and isinstance(b, numbers) else T.StringType()


def stored_schema(spark: SparkSession, output_dir: str) -> T.StructType:
    """The schema as of the newest start, or one without fields."""
    log = storage.read_parquet_or_none(spark, f"{output_dir}/schema")
    newest = log.orderBy(F.desc("started_at")).first() if log is not None else None
    return T.StructType.fromJson(json.loads(newest.schema)) if newest else T.StructType([])


def find_schema(spark: SparkSession, files: DataFrame, output_dir: str) -> T.StructType:
    """Infer the schema of ``files``, join it with the stored one, and store it."""
    found = joined_schema(stored_schema(spark, output_dir), infer_schema(spark, files))
    needed = [T.StructField(name, T.StringType()) for name in NEEDED]
    schema = T.StructType(needed + [f for f in found.fields if f.name not in NEEDED])
    row = spark.createDataFrame([(schema.json(),)], "schema string").withColumn("started_at", F.current_timestamp())
    row.coalesce(1).write.mode("append").parquet(f"{output_dir}/schema")
    return schema


def _keep_newest(output_dir: str, schema: T.StructType):
    needed = T.StructType([f for f in schema.fields if f.name in NEEDED])

    def apply(files: DataFrame, batch_id: int) -> None:
        parsed = parse_files(files, needed).persist()
        try:
            storage.write_parquet(rejected_of(parsed), f"{output_dir}/quarantine/batch_id={batch_id}")
            event = F.col("event")
            accepted = parsed.where(F.col("reason").isNull()).select(
                event[ORDER_KEY].alias(ORDER_KEY), parse_instant(event[EVENT_TIME_TEXT]).alias("event_time"),
                version_number(event[VERSION]).alias("version_number"), "arrived_at", "file_name", "content",
            )
            storage.write_parquet(latest_per_key(accepted, ORDER_KEY), f"{output_dir}/orders/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    return apply


def start_orders_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 10,
    trigger_seconds: float | None = 30.0,
    bundled: bool = False,
):
    """Start the stream; returns the ``StreamingQuery``. Each micro-batch sets
    unusable files aside with their reason and keeps the newest document of each
    of its orders. ``bundled`` as in ``json_stream.landing_files``."""
    schema = find_schema(spark, landing_files(spark.read, landing_dir, bundled), output_dir)
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        landing_files(reader, landing_dir, bundled)
        .writeStream.foreachBatch(_keep_newest(output_dir, schema))
        .option("checkpointLocation", checkpoint_dir)
    )
    return start(writer, trigger_seconds)


def current_documents(spark: SparkSession, output_dir: str) -> DataFrame:
    """Each order's current document: the order columns, and ``event`` with all
    fields of the stored schema."""
    newest = latest_per_key(spark.read.parquet(f"{output_dir}/orders").drop("batch_id"), ORDER_KEY, SNAPSHOT_ORDER)
    return newest.withColumn("event", parse_event(stored_schema(spark, output_dir)))


def parse_event(schema: T.StructType) -> Column:
    return F.from_json(F.regexp_replace("content", f"^{BOM}", ""), schema)


def _text_field(documents: DataFrame, name: str) -> Column:
    fields = documents.schema["event"].dataType.names
    return F.col("event")[name].cast("string") if name in fields else F.lit(None).cast("string")


def order_overview(documents: DataFrame) -> DataFrame:
    """Status, sales channel and units of each current document. Quantities
    count if they are whole numbers, also when written as text."""
    # Through JSON text, since the inferred type of a quantity depends on the files.
    lines = F.from_json(F.to_json("event"), "list_item_pedi array<struct<qtd_item_pedi:string>>")["list_item_pedi"]
    whole = F.transform(lines["qtd_item_pedi"], lambda q: F.when(q.rlike(r"^[+-]?[0-9]+(\.0+)?$"), q.try_cast("decimal(38,0)")).try_cast("bigint"))
    counted = F.filter(whole, lambda q: q.isNotNull())
    return documents.select(
        F.col(ORDER_KEY).alias("order_id"),
        F.col("event_time").alias("updated_at"),
        "file_name",
        _text_field(documents, "stat_pedi").alias("order_status"),
        _text_field(documents, "cod_canal_vend").alias("sales_channel"),
        F.when(F.size(counted) > 0, F.aggregate(counted, F.lit(0).cast("bigint"), lambda a, q: a + q)).alias("units"),
    )
