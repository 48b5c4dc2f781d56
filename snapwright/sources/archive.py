"""An archive of raw landing files by event date.

Landing folders fill with small files, one per snapshot. The archive holds the
same texts in few large Parquet files per event date, with their names and
arrival times, so the whole history can be parsed again without the landing
folder. Each run adds one part to the dates it has files for; a date that has
gathered ``MAX_PARTS`` parts is rewritten as one, so many small runs leave few
files and a text is rewritten only now and then.

A run counts once a row in ``_commits`` names the parts of every date. One that
stops before that leaves the archive as it was. One writer at a time.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapwright.functions.time import parse_instant, utc_date
from snapwright.operators.latest import latest_per_key
from snapwright.schema import EVENT_TIME_TEXT, ORDER_KEY
from snapwright.sources import storage
from snapwright.sources.json_files import parse_files, rejected_of
from snapwright.sources.tables import event_files

MAX_PARTS = 8
LAYOUT = (
    StructType()
    .add("file_name", "string")
    .add("arrived_at", "timestamp")
    .add("order_id", "string")
    .add("content", "string")
    .add("part", "string")
    .add("event_date", "date")
)


def _parts(spark: SparkSession, archive_dir: str) -> dict[str, list[str]]:
    """The parts of each event date as of the newest run."""
    last = storage.newest_commit(spark, archive_dir)
    return json.loads(last["parts"]) if last else {}


def archived_files(spark: SparkSession, archive_dir: str, dates: list[str] | None = None) -> DataFrame:
    """The archived files with their ``event_date``, all or those of some dates
    (written yyyy-MM-dd). The columns are those of a bundled landing folder."""
    return _read(spark, archive_dir, {d: p for d, p in _parts(spark, archive_dir).items() if dates is None or d in dates})


def _read(spark: SparkSession, archive_dir: str, parts: dict[str, list[str]]) -> DataFrame:
    stored = storage.read_parquet_or_none(spark, f"{archive_dir}/files", LAYOUT)
    if stored is None:
        return spark.createDataFrame([], LAYOUT).drop("part")
    wanted = [f"{part}/{date}" for date, own in parts.items() for part in own]
    return stored.where(F.concat_ws("/", "part", F.col("event_date").cast("string")).isin(wanted)).drop("part")


def archive_files(spark: SparkSession, files: DataFrame, archive_dir: str) -> None:
    """Add ``files`` (``file_name``, ``arrived_at``, ``content``) to the archive,
    each once under the UTC date of its event time. Names archived before are
    skipped, and of a name given twice the newest arrival counts. Files that
    cannot become snapshots go to ``quarantine`` with their reason, once too."""
    parts = _parts(spark, archive_dir)
    parsed = parse_files(files)
    quarantined = storage.read_parquet_or_none(spark, f"{archive_dir}/quarantine")
    rejected = latest_per_key(rejected_of(parsed), "file_name", ["arrived_at", "content"])
    if quarantined is not None:
        rejected = rejected.join(quarantined.select("file_name"), "file_name", "left_anti")
    rejected.write.mode("append").parquet(f"{archive_dir}/quarantine")

    event = F.col("event")
    usable = parsed.where(F.col("reason").isNull()).select(
        "file_name", "arrived_at", event[ORDER_KEY].alias("order_id"), "content", utc_date(parse_instant(event[EVENT_TIME_TEXT])).alias("event_date")
    )
    known = _read(spark, archive_dir, parts).select("file_name")
    new = latest_per_key(usable.join(known, "file_name", "left_anti"), "file_name", ["arrived_at", "content"])
    added = _write_part(new, archive_dir)
    grown = {date: [*parts.get(date, []), *added.get(date, [])] for date in {*parts, *added}}
    full = {date: own for date, own in grown.items() if len(own) >= MAX_PARTS}
    replaced = _write_part(_read(spark, archive_dir, full), archive_dir) if full else {}
    if added:
        storage.commit(spark, f"{archive_dir}/_commits", 0, parts=json.dumps(grown | replaced))


def _write_part(files: DataFrame, archive_dir: str) -> dict[str, list[str]]:
    """Write ``files`` as a new part; returns the dates it holds with its name."""
    part = storage.new_folder_in("", "part").lstrip("/")
    folder = f"{archive_dir}/files/part={part}"
    storage.write_parquet(files.hint("rebalance", F.col("event_date")), folder, ["event_date"])
    dates = files.sparkSession.read.schema(StructType([f for f in LAYOUT.fields if f.name != "part"])).parquet(folder).select("event_date").distinct()
    return {str(r.event_date): [part] for r in dates.collect()}


def archive_summary(archived: DataFrame) -> DataFrame:
    """Files, orders, bytes and last arrival of each event date."""
    return archived.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_distinct("order_id").alias("n_orders"),
        F.sum(F.octet_length("content")).cast("bigint").alias("content_bytes"),
        F.max("arrived_at").alias("last_arrival"),
    )


def landing_file_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all landing files; what the archive holds for each event date."""
    archive_dir = storage.new_folder(spark, "file-archive")
    archive_files(spark, event_files(spark, tables_dir), archive_dir)
    return archive_summary(archived_files(spark, archive_dir))
