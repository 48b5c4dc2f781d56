"""Event rows made up for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.schema import event_schema

UTC = dt.timezone.utc
START = dt.datetime(2024, 3, 1, tzinfo=UTC)


def instant(hours: float) -> str:
    """ISO-8601 text of so many hours after ``START``."""
    return (START + dt.timedelta(hours=hours)).strftime("%Y-%m-%dT%H:%M:%S.000Z")


def events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Event rows with the given columns; arrival is ``START`` and all others
    are null unless given."""
    schema = event_schema()
    kinds = {f.name: f.dataType for f in schema.fields}
    names = [n for n in dict.fromkeys(k for r in rows for k in r) if n not in ("file_name", "arrived_at")]
    given = "file_name string, arrived_at timestamp" + "".join(f", {n} {kinds[n].simpleString()}" for n in names)
    data = [(r["file_name"], r.get("arrived_at", START), *[r.get(n) for n in names]) for r in rows]
    df = spark.createDataFrame(data, given)
    return df.select("file_name", "arrived_at", *[F.col(n) if n in names else F.lit(None).cast(kinds[n]).alias(n) for n in kinds])
