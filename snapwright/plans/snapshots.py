"""Reports on the raw snapshot stream: which snapshot is current, which rows
are unusable, copies and re-sends, and how late files arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.functions.time import parse_instant, utc_date, whole_seconds_between
from snapwright.operators.latest import (
    content_key,
    current_snapshots,
    invalid_reason,
    max_event_time,
    valid_snapshots,
)
from snapwright.schema import EVENT_TIME_TEXT, ORDER_KEY
from snapwright.sources import storage
from snapwright.sources.tables import order_events, order_state

# DuckDB reference SQL: the current snapshot of each order, by event time,
# integer version (absent lowest), arrival and file name.
INSTANT_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})"
CURRENT_ORDERS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY txt_detl_idt_pedi_pgto
      ORDER BY event_time DESC, version_number DESC NULLS LAST, arrived_at DESC, file_name DESC) AS rn
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(dat_atui,
             '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})')
           THEN TRY_CAST(dat_atui AS TIMESTAMPTZ) END AS event_time,
      CASE WHEN regexp_full_match(num_ulti_vers_sist, '[+-]?[0-9]{1,38}')
           THEN CAST(num_ulti_vers_sist AS HUGEINT) END AS version_number
    FROM order_events) v
  WHERE txt_detl_idt_pedi_pgto IS NOT NULL AND event_time IS NOT NULL) r
WHERE rn = 1
"""

# DuckDB reference SQL: latest snapshot per order with its snapshot count.
LATEST_SNAPSHOT_PER_ORDER_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
valid AS (
  SELECT txt_detl_idt_pedi_pgto, file_name FROM order_events
  WHERE txt_detl_idt_pedi_pgto IS NOT NULL
    AND regexp_full_match(dat_atui,
          '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
    AND TRY_CAST(dat_atui AS TIMESTAMPTZ) IS NOT NULL)
SELECT c.txt_detl_idt_pedi_pgto, c.event_time AS dat_atui, c.num_ulti_vers_sist, c.file_name,
       c.stat_pgto, c.stat_pedi, n.n_snapshots
FROM cur c JOIN (SELECT txt_detl_idt_pedi_pgto, count(DISTINCT file_name) AS n_snapshots
                 FROM valid GROUP BY 1) n USING (txt_detl_idt_pedi_pgto)
"""


# DuckDB reference SQL: valid ISO-8601 instant of a text column (or NULL).
def instant_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, "
        "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})') "
        f"THEN TRY_CAST({column} AS TIMESTAMPTZ) END"
    )


# DuckDB reference SQL: each distinct file's update-time text and instant.
EVENT_TIME_PARSE_SQL = f"""
SELECT file_name, any_value(dat_atui) AS dat_atui, any_value({instant_sql("dat_atui")}) AS event_time
FROM order_events GROUP BY file_name
"""

# DuckDB reference SQL: greatest valid event time and files per order id.
MAX_EVENT_TIME_PER_ORDER_SQL = f"""
SELECT txt_detl_idt_pedi_pgto, max({instant_sql("dat_atui")}) AS max_time, count(DISTINCT file_name) AS n_files
FROM order_events WHERE txt_detl_idt_pedi_pgto IS NOT NULL GROUP BY 1
"""

# DuckDB reference SQL: files that cannot be snapshots, first reason first.
INVALID_EVENT_ROWS_SQL = f"""
SELECT file_name, arrived_at, txt_detl_idt_pedi_pgto, dat_atui,
       CASE WHEN txt_detl_idt_pedi_pgto IS NULL THEN 'missing_key' ELSE 'bad_time' END AS reason
FROM (SELECT DISTINCT file_name, arrived_at, txt_detl_idt_pedi_pgto, dat_atui FROM order_events)
WHERE txt_detl_idt_pedi_pgto IS NULL OR {instant_sql("dat_atui")} IS NULL
"""


# DuckDB reference SQL: current snapshots that landed more than ten minutes
# after their own event time.
LATE_WINNER_ORDERS_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL})
SELECT txt_detl_idt_pedi_pgto, event_time, arrived_at,
       CAST(floor((epoch_us(arrived_at) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM cur WHERE epoch_us(arrived_at) - epoch_us(event_time) > 600000000
"""

# DuckDB reference SQL: files per UTC arrival day with unusable and late files.
ARRIVAL_LAG_PROFILE_SQL = f"""
WITH f AS (
  SELECT file_name, any_value(arrived_at) AS arrived_at, any_value(txt_detl_idt_pedi_pgto) AS k,
         any_value({instant_sql("dat_atui")}) AS t
  FROM order_events GROUP BY file_name)
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day, count(*) AS n_files,
       count(*) FILTER (WHERE t IS NULL) AS n_invalid_time,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(t) > 600000000) AS n_late,
       max(CAST(floor((epoch_us(arrived_at) - epoch_us(t)) / 1000000.0) AS BIGINT)) AS max_lag_seconds,
       count(DISTINCT k) AS n_orders
FROM f GROUP BY 1
"""

# DuckDB reference SQL: snapshot content delivered more than once.
DUPLICATE_SNAPSHOT_REPORT_SQL = """
SELECT min(file_name) AS first_file_name, txt_detl_idt_pedi_pgto, dat_atui, count(*) AS n_rows,
       count(DISTINCT file_name) AS n_files, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM order_events
GROUP BY txt_detl_idt_pedi_pgto, dat_atui, dat_hor_tran, num_ulti_vers_sist, cod_aces_tokn, cod_idef_clie, idt_loja,
         stat_pgto, stat_pedi, objt_sub_stat_pedi, list_desc_item_pedi, objt_clie, objt_ende_entg_pedi,
         objt_des_rsum, list_item_pedi, list_envo, list_prmo
HAVING count(*) > 1
"""

# DuckDB reference SQL: each order's current snapshot as known at 2025-01-01.
_LANDED_BY_DEFAULT_AS_OF = CURRENT_ORDERS_SQL.replace(
    "FROM order_events) v", "FROM order_events WHERE arrived_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00') v"
)
ORDER_STATE_AS_OF_SQL = f"""
SELECT txt_detl_idt_pedi_pgto, event_time AS dat_atui, stat_pgto, stat_pedi, file_name
FROM ({_LANDED_BY_DEFAULT_AS_OF})
"""

# DuckDB reference SQL: newest batch snapshot per order not older than the stored one.
FRESHNESS_FILTER_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL})
SELECT c.txt_detl_idt_pedi_pgto, c.event_time AS batch_time, s.dat_atui AS stored_time, c.file_name
FROM cur c LEFT JOIN order_state s USING (txt_detl_idt_pedi_pgto)
WHERE s.dat_atui IS NULL OR c.event_time >= s.dat_atui
"""


def latest_snapshot_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current snapshot of each order and the number of distinct valid files."""
    events = order_events(spark, tables_dir)
    current = current_snapshots(events).select(
        ORDER_KEY,
        F.col("event_time").alias("dat_atui"),
        "num_ulti_vers_sist",
        "file_name",
        "stat_pgto",
        "stat_pedi",
    )
    counts = (
        valid_snapshots(events)
        .groupBy(ORDER_KEY)
        .agg(F.count_distinct("file_name").alias("n_snapshots"))
    )
    return current.join(counts, ORDER_KEY)


def event_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct file's update-time text and the UTC instant it denotes."""
    return (
        order_events(spark, tables_dir)
        .select("file_name", EVENT_TIME_TEXT)
        .dropDuplicates(["file_name"])
        .select("file_name", EVENT_TIME_TEXT, parse_instant(EVENT_TIME_TEXT).alias("event_time"))
    )


def max_event_time_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest valid event time per order id and its number of files."""
    return max_event_time(order_events(spark, tables_dir))


def invalid_rows_of(events: DataFrame) -> DataFrame:
    """Every distinct file that cannot be a snapshot, with the first failing reason."""
    return (
        events.dropDuplicates(["file_name"])
        .select("file_name", "arrived_at", ORDER_KEY, EVENT_TIME_TEXT, invalid_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def invalid_event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the unusable files of order_events to a rejects table and return it."""
    folder = storage.new_folder(spark, "rejects")
    storage.write_parquet(invalid_rows_of(order_events(spark, tables_dir)), folder)
    return spark.read.parquet(folder)


def late_winner_orders(spark: SparkSession, tables_dir: str, allowance_seconds: int = 600) -> DataFrame:
    """Orders whose current snapshot landed more than the allowance after its
    event time: the rows a watermark of that size would put at risk."""
    lag = whole_seconds_between(F.col("event_time"), F.col("arrived_at"))
    return (
        current_snapshots(order_events(spark, tables_dir))
        .where((F.unix_micros("arrived_at") - F.unix_micros("event_time")) > F.lit(allowance_seconds * 1_000_000))
        .select(ORDER_KEY, "event_time", "arrived_at", lag.alias("lag_seconds"))
    )


def duplicate_snapshot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots delivered more than once: exact copies of a file and the same
    content re-sent under new file names. Rows are grouped by a hash of their
    content (every column but file name and arrival), so only narrow rows are
    shuffled; the order id and time text are part of that content."""
    events = order_events(spark, tables_dir)
    return (
        events.select(content_key(events).alias("_content"), "file_name", "arrived_at", ORDER_KEY, EVENT_TIME_TEXT)
        .groupBy("_content")
        .agg(
            F.min("file_name").alias("first_file_name"),
            F.any_value(ORDER_KEY).alias(ORDER_KEY),
            F.any_value(EVENT_TIME_TEXT).alias(EVENT_TIME_TEXT),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("file_name").alias("n_files"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .where(F.col("n_rows") > 1)
        .select("first_file_name", ORDER_KEY, EVENT_TIME_TEXT, "n_rows", "n_files", "first_arrival", "last_arrival")
    )


def arrival_lag_profile(spark: SparkSession, tables_dir: str, allowance_seconds: int = 600) -> DataFrame:
    """Per UTC arrival day: files, unusable times, late files, worst lag and
    orders, to choose a lateness allowance for the stream."""
    files = order_events(spark, tables_dir).select("file_name", "arrived_at", ORDER_KEY, EVENT_TIME_TEXT)
    files = files.dropDuplicates(["file_name"]).withColumn("t", parse_instant(EVENT_TIME_TEXT))
    lag_micros = F.unix_micros("arrived_at") - F.unix_micros("t")
    return files.groupBy(utc_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("t").isNull()).alias("n_invalid_time"),
        F.count_if(lag_micros > F.lit(allowance_seconds * 1_000_000)).alias("n_late"),
        F.max(whole_seconds_between(F.col("t"), F.col("arrived_at"))).alias("max_lag_seconds"),
        F.count_distinct(ORDER_KEY).alias("n_orders"),
    )


DEFAULT_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def order_state_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each order's current snapshot as known at ``as_of``: only files that
    had landed by then take part."""
    cutoff = F.timestamp_micros(F.lit(int(as_of.timestamp() * 1_000_000)))
    landed = order_events(spark, tables_dir).where(F.col("arrived_at") <= cutoff)
    return current_snapshots(landed).select(
        ORDER_KEY, F.col("event_time").alias("dat_atui"), "stat_pgto", "stat_pedi", "file_name"
    )


def freshness_filter_of(batch: DataFrame, state: DataFrame) -> DataFrame:
    """Keep each key's batch snapshot that is at least as new as the stored
    one (time only), or whose key has no stored time."""
    cand = current_snapshots(batch).select(ORDER_KEY, F.col("event_time").alias("batch_time"), "file_name")
    stored = state.select(ORDER_KEY, F.col("dat_atui").alias("stored_time"))
    return (
        cand.join(stored, ORDER_KEY, "left")
        .where(F.col("stored_time").isNull() | (F.col("batch_time") >= F.col("stored_time")))
        .select(ORDER_KEY, "batch_time", "stored_time", "file_name")
    )


def freshness_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch snapshots of order_events that are not older than order_state."""
    return freshness_filter_of(order_events(spark, tables_dir), order_state(spark, tables_dir))
