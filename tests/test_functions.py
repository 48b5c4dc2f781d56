"""Column functions: instants, versions, keys (session is not in UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from snapwright.functions import hours_between, parse_instant, stable_key, utc_date, utc_month, version_number

UTC = dt.timezone.utc


def _epoch(v):
    return None if v is None else round(v.timestamp())


def test_parse_instant_honours_offsets_and_rejects_invalid_text(spark):
    texts = [
        ("2024-05-01T09:00:00.000-03:00", dt.datetime(2024, 5, 1, 12, tzinfo=UTC)),
        ("2024-05-01T12:00:00.000Z", dt.datetime(2024, 5, 1, 12, tzinfo=UTC)),
        ("2024-01-01T10:00:00.000+05:30", dt.datetime(2024, 1, 1, 4, 30, tzinfo=UTC)),
        ("2024-02-29T23:59:59.999Z", dt.datetime(2024, 2, 29, 23, 59, 59, 999000, tzinfo=UTC)),
        ("2024-01-01T25:00:00.000Z", None),
        ("2024-01-01T10:61:00.000Z", None),
        ("2024-02-30T10:00:00.000Z", None),
        ("2024-13-01T00:00:00.000Z", None),
        ("31/12/2024 10:00", None),
        ("1717171717000", None),
        ("", None),
        ("n/a", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_instant("t")).collect()]
    for (text, want), value in zip(texts, got):
        assert (value is None) == (want is None), text
        if want is not None:
            assert abs(value.timestamp() - want.timestamp()) < 1e-3, text


def test_calendar_parts_are_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("2024-03-01T01:30:00.000Z",)], "t string").select(parse_instant("t").alias("ts"))
    row = df.select(utc_date("ts").alias("d"), utc_month("ts").alias("m")).first()
    assert row["d"] == dt.date(2024, 3, 1)
    assert row["m"] == "2024-03"


def test_hours_between(spark):
    df = spark.createDataFrame([("2024-03-01T00:00:00.000Z", "2024-03-01T01:30:00.000-01:00")], "a string, b string")
    assert df.select(hours_between(parse_instant("a"), parse_instant("b"))).first()[0] == 2.5


def test_version_number_compares_numerically(spark):
    df = spark.createDataFrame([("9",), ("10",), (None,), ("x1",), ("1000000000000000001",), ("-" + "8" * 40,), ("8" * 40,)], "v string")
    got = [r[0] for r in df.select(version_number("v")).collect()]
    assert got == [9, 10, None, None, 1000000000000000001, -(10**38 - 1), 10**38 - 1]


def test_stable_key_is_deterministic_and_separates_parts(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), ("1", "23")], "a string, b string")
    keys = [r[0] for r in df.select(stable_key("a", "b")).collect()]
    assert keys[0] == keys[2] and keys[0] != keys[1]
    assert all(len(k) == 64 for k in keys)
    nulls = spark.createDataFrame([(None, "x")], "a string, b string").select(stable_key("a", "b")).first()[0]
    assert nulls is not None
    assert df.select(F.concat("a", "b")).collect()[0][0] == df.select(F.concat("a", "b")).collect()[1][0]
