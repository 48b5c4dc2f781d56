"""Packing, unpacking, unnesting and slimming nested columns, and
user-defined tables added to the model."""

from __future__ import annotations

from pyspark.sql import functions as F

from snapwright.operators.nested import count_elements, pack, slim, unnest, unpack
from snapwright.plans import order_model

# Made-up rows: a null element, an empty array, a null array and a null struct.
ROWS = [
    ("a", [("x", 1), ("y", None)], ("s1", 2.0)),
    ("b", [], ("s2", None)),
    ("c", None, None),
    ("d", [None, ("z", 3)], ("s3", 1.5)),
]
SCHEMA = "k string, arr array<struct<name:string,qty:bigint>>, obj struct<code:string,value:double>"


def test_pack_and_unpack_round_trip(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    packed = pack(df, ["k"], "event")
    assert packed.columns == ["k", "event"]
    back = unpack(packed, "event")
    assert sorted(back.collect()) == sorted(df.collect())


def test_unnest_keeps_positions_and_skips_null_or_empty_arrays(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted((r["k"], r["position"], r["element"] and r["element"]["name"]) for r in unnest(df, "arr", ["k"]).collect())
    assert got == [("a", 0, "x"), ("a", 1, "y"), ("d", 0, None), ("d", 1, "z")]
    counts = {r["k"]: r["n"] for r in df.select("k", count_elements("arr").alias("n")).collect()}
    assert counts == {"a": 2, "b": 0, "c": 0, "d": 2}


def test_slim_keeps_positions_nulls_and_empty_arrays(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["k"]: r for r in slim(df, ["k"], {"arr": ["qty"], "obj": ["value"]}).collect()}
    assert [e["qty"] for e in got["a"]["arr"]] == [1, None]
    assert got["b"]["arr"] == [] and got["c"]["arr"] is None
    assert [e["qty"] for e in got["d"]["arr"]] == [None, 3]
    assert got["a"]["obj"]["value"] == 2.0 and got["c"]["obj"]["value"] is None
    assert slim(df, ["k"], {"arr": ["qty"]}).schema["arr"].dataType.simpleString() == "array<struct<qty:bigint>>"


def test_user_defined_tables_join_the_model(spark, small_dir):
    from snapwright.operators.latest import current_snapshots

    snaps = current_snapshots(spark.read.parquet(f"{small_dir}/order_events.parquet"))

    def order_channels(s):
        return s.groupBy(F.col("cod_idef_clie").alias("client_app")).agg(F.count(F.lit(1)).alias("n_orders"))

    tables = order_model.build(snaps, extra={"order_channels": order_channels})
    assert list(tables)[:8] == order_model.MODEL_TABLES
    assert tables["order_channels"].agg(F.sum("n_orders")).first()[0] == snaps.count()
