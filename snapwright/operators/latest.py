"""Latest snapshot per key, and the checks around it.

Every snapshot is a full copy of its entity, so the current state of a key is
simply its greatest snapshot under one total order (``functions.ordering``).
The reduction is a ``row_number() = 1`` window: Spark plans it with a
group limit on both sides of the shuffle, so each map task forwards at most one
row per key and a key holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapwright.functions.ordering import snapshot_order, version_number
from snapwright.functions.time import parse_instant
from snapwright.schema import EVENT_TIME_TEXT, ORDER_KEY, VERSION


def with_event_time(events: DataFrame, text_col: str = EVENT_TIME_TEXT) -> DataFrame:
    """Add ``event_time`` (the instant of ``dat_atui``, null when invalid)
    and ``version_number`` (the version as an integer)."""
    return events.withColumn("event_time", parse_instant(text_col)).withColumn(
        "version_number", version_number(VERSION)
    )


def valid_snapshots(events: DataFrame, key: str = ORDER_KEY) -> DataFrame:
    """Rows usable as snapshots: a non-null key and a valid event time."""
    return with_event_time(events).where(F.col(key).isNotNull() & F.col("event_time").isNotNull())


def invalid_reason(key: str = ORDER_KEY) -> Column:
    """First reason a parsed event row cannot be a snapshot, else null."""
    return (
        F.when(F.col(key).isNull(), F.lit("missing_key"))
        .when(parse_instant(EVENT_TIME_TEXT).isNull(), F.lit("bad_time"))
    )


def latest_per_key(
    df: DataFrame, keys: list[str] | str, order: list[str] | list[Column] | None = None
) -> DataFrame:
    """Keep the greatest row of each key under ``order`` (default: the
    snapshot order). Ties on the whole order keep one of the tied rows, which
    for the snapshot order can only be exact copies."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    if order is None:
        order_cols = snapshot_order()
    else:
        order_cols = [F.col(o).desc_nulls_last() if isinstance(o, str) else o for o in order]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def current_snapshots(events: DataFrame, key: str = ORDER_KEY) -> DataFrame:
    """The current snapshot of every key: its greatest valid row.

    Keeps every input column and adds ``event_time`` and ``version_number``.
    """
    return latest_per_key(valid_snapshots(events, key), key)


def max_event_time(events: DataFrame, key: str = ORDER_KEY) -> DataFrame:
    """Greatest valid event time per non-null key (null when none is valid),
    and the number of distinct files carrying the key."""
    return (
        events.where(F.col(key).isNotNull())
        .select(key, parse_instant(EVENT_TIME_TEXT).alias("event_time"), "file_name")
        .groupBy(key)
        .agg(F.max("event_time").alias("max_time"), F.count_distinct("file_name").alias("n_files"))
    )


def content_key(df: DataFrame, exclude: tuple[str, ...] = ("file_name", "arrived_at")) -> Column:
    """SHA-256 of a row's content (every column but ``exclude``) as JSON text.
    With a fixed schema the JSON text determines the content, so equal keys
    mean equal content short of a SHA-256 collision."""
    payload = [c for c in df.columns if c not in exclude]
    return F.sha2(F.to_json(F.struct(*payload)), 256)


def fingerprint(column: str) -> Column:
    """16 bytes that stand for a nested value when it is only compared: the MD5
    of its JSON text, null for null."""
    return F.when(F.col(column).isNotNull(), F.unhex(F.md5(F.to_json(F.struct(column)))))


def distinct_snapshots(events: DataFrame, key: str = ORDER_KEY, keep: list[str] | None = None, compare: list[str] = ()) -> DataFrame:
    """Valid snapshots with copies removed: rows equal in every event column
    count once, keeping the least file name (and its arrival).

    Copies are found by the key and a content hash, so the shuffle moves only
    the columns in ``keep`` (all when None) besides the ordering columns. Nested
    columns in ``compare`` are replaced by their ``fingerprint`` before it."""
    v = valid_snapshots(events, key).withColumn("_content", content_key(events))
    if keep is not None:
        cols = [key, "file_name", "arrived_at", "event_time", "version_number", *keep, "_content"]
        v = v.select(*dict.fromkeys(cols), *[fingerprint(c).alias(c) for c in compare])
    w = Window.partitionBy(key, "_content").orderBy(F.col("file_name").asc(), F.col("arrived_at").asc())
    return v.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy", "_content")
