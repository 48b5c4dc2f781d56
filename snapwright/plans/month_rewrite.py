"""Incremental model writes: state and tables are partitioned by the UTC month
in which an order was created, and a batch of events rewrites only the months of
the orders it changed.

Layout of an output folder: ``state`` and ``tables/<name>`` hold partitions
``attempt=<a>/created_month=<m>``. A batch writes the months it changed under a
new attempt and becomes current when one row is appended to the commit log, which
names the attempt that holds each month. Nothing is replaced in place: a batch
that stops anywhere leaves the commit before it current, and trying it again
gives the same tables. One writer at a time.

Per batch:

1. reduce the events to one candidate per order, and keep invalid rows to set them aside;
2. compare them with the stored orders, of which only the key, the month and the
   columns that order snapshots are read; what loses is forgotten here;
3. read the months that the winners leave or enter, put the winners in, and write
   those months of the state and then of every table, all under one attempt;
4. commit.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from snapwright.functions.time import parse_instant, utc_month
from snapwright.operators.upsert import (
    candidates_and_rejects,
    empty_state,
    normalize_state,
    order_group,
    read_state_or_empty,
    stored_order,
    state_snapshots,
)
from snapwright.operators.latest import valid_snapshots
from snapwright.plans import order_model
from snapwright.plans.model_build import ORDER_MODEL_BATCH_BUILD_SQL
from snapwright.schema import EVENT_TIME_TEXT, ORDER_KEY, STATE_COLUMNS
from snapwright.sources import storage
from snapwright.sources.tables import order_events, table_path

PARTITION = "created_month"
ATTEMPT = "attempt"
UNKNOWN_MONTH = "unknown"


# DuckDB reference SQL: the batch build's fact with its creation month.
ORDER_MODEL_MONTH_REWRITE_SQL = f"""
SELECT *, coalesce(strftime(timezone('UTC', created_at), '%Y-%m'), 'unknown') AS created_month
FROM ({ORDER_MODEL_BATCH_BUILD_SQL})
"""


def created_month(created_text) -> F.Column:
    """UTC 'yyyy-MM' of the creation time, 'unknown' when invalid or null."""
    return F.coalesce(utc_month(parse_instant(created_text)), F.lit(UNKNOWN_MONTH))


def _with_month(state: DataFrame) -> DataFrame:
    return normalize_state(state).withColumn(PARTITION, created_month(F.col("event")["dat_hor_tran"]))


class MonthPartitionedModel:
    """The order model under ``output_dir``, partitioned by creation month.

    ``user_tables`` are written with the eight tables (see
    ``order_model.definitions``); their rows must each come from one order, since
    only the months that changed are rebuilt. ``on_table_written`` is called with
    the name of each table once it is written, before the commit."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        user_tables: dict[str, Callable] | None = None,
        on_table_written: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.output_dir = output_dir.rstrip("/")
        self.definitions = order_model.definitions(user_tables)
        self.on_table_written = on_table_written
        self._layout = _with_month(empty_state(spark)).schema
        self._own: set[str] = set()  # attempts that this object wrote
        self._replaced: list[str] = []  # partitions of them that the newest commit no longer needs

    def months(self) -> dict[str, str] | None:
        """The attempt that holds each month as of the newest commit, if any."""
        last = storage.newest_commit(self.spark, self.output_dir)
        return json.loads(last["months"]) if last else None

    def _read(self, folder: str, schema: StructType, months: dict[str, str]) -> DataFrame:
        """The committed partitions of ``folder``."""
        stored = storage.read_parquet_or_none(self.spark, f"{self.output_dir}/{folder}", StructType([*schema.fields, StructField(ATTEMPT, StringType())]))
        if stored is None:
            return self.spark.createDataFrame([], schema)
        current = [f"{a}/{m}" for m, a in months.items()]
        return stored.where(F.concat_ws("/", ATTEMPT, PARTITION).isin(current)).select(schema.names)

    def _state(self, months: dict[str, str]) -> DataFrame:
        return self._read("state", self._layout, months)

    def state(self) -> DataFrame:
        """The stored orders with their ``created_month``."""
        return self._state(self.months() or {})

    def table(self, name: str) -> DataFrame:
        """A table with its ``created_month`` column; ``seller`` is read as the
        distinct sellers over all months."""
        if name not in self.definitions:
            raise ValueError(f"no definition of table {name} was given")
        empty = self._define(name, self.spark.createDataFrame([], self._layout))
        table = self._read(f"tables/{name}", empty.schema, self.months() or {})
        return table.drop(PARTITION).distinct() if name == "seller" else table

    def _define(self, name: str, state: DataFrame) -> DataFrame:
        snapshots = state_snapshots(state.select(*STATE_COLUMNS)).withColumn(PARTITION, created_month(F.col("dat_hor_tran")))
        return self.definitions[name](snapshots, carry=(PARTITION,))

    def initialize(self, initial_state: str | None) -> None:
        """Commit the model of a stored state alone (missing or empty: no
        orders), unless something is committed already."""
        if self.months() is None:
            self._write(_with_month(read_state_or_empty(self.spark, initial_state)), {}, set(), 0)

    def apply(self, events: DataFrame, batch_id: int = 0, rejects: str | None = None) -> list[str]:
        """Upsert ``events`` and commit; returns the months rewritten. Snapshots
        that lose against the stored ones, or are stored already, rewrite nothing.
        Rows that are no valid snapshots are written to the folder ``rejects`` if
        one is given."""
        months = self.months() or {}
        state = self._state(months)
        known = state.select(F.col(ORDER_KEY).alias("_key"), stored_order(F.col).alias("_stored"), F.col(PARTITION).alias("_old_month"))
        given = candidates_and_rejects(events if rejects else valid_snapshots(events).select(events.columns))
        given = given.withColumn(PARTITION, created_month(F.col("event")["dat_hor_tran"]))
        won = given.join(known, F.col("group") == order_group("_key"), "left").where(F.col("_key").isNull() | (stored_order(F.col) > F.col("_stored")))
        work = storage.new_folder_in(self.output_dir, "winners")
        try:
            storage.write_parquet(won.drop("_key", "_stored"), work)
            reduced = self.spark.read.parquet(work)
            if rejects:
                invalid = reduced.where("reason is not null")
                columns = ["file_name", "arrived_at", ORDER_KEY, F.col("given_time").alias(EVENT_TIME_TEXT), "reason"]
                storage.write_parquet(invalid.select(*columns), rejects)
            winners = reduced.where("reason is null").drop("group", "reason", "given_time")
            changed = winners.select(F.explode(F.array(PARTITION, "_old_month")).alias("m")).where("m is not null").distinct()
            touched = {r.m for r in changed.collect()}
            if touched:
                stay = state.where(F.col(PARTITION).isin(*touched)).join(winners.select(ORDER_KEY), ORDER_KEY, "left_anti")
                self._write(stay.unionByName(winners.drop("_old_month")), months, touched, batch_id)
        finally:
            storage.remove_own_folder(self.spark, work)
        return sorted(touched)

    def _write(self, rows: DataFrame, months: dict[str, str], touched: set[str], batch_id: int) -> None:
        """Write ``rows``, the whole content of the months ``touched``, with
        their tables, and commit them beside the other ``months``."""
        attempt = storage.new_folder_in("", f"{batch_id:012d}").lstrip("/")
        folder = f"{self.output_dir}/{{}}/{ATTEMPT}={attempt}"
        self._own.add(attempt)
        storage.write_parquet(rows.hint("rebalance", F.col(PARTITION)), folder.format("state"), [PARTITION])
        written = self.spark.read.schema(self._layout).parquet(folder.format("state"))

        def write_table(name: str) -> None:
            storage.write_parquet(self._define(name, written), folder.format(f"tables/{name}"), [PARTITION])

        with ThreadPoolExecutor(max_workers=len(self.definitions) + 1) as pool:
            found = pool.submit(written.select(PARTITION).distinct().collect)
            jobs = {pool.submit(write_table, name): name for name in self.definitions}
            live = {r[0]: attempt for r in found.result()}
            for job in as_completed(jobs):
                job.result()
                if self.on_table_written:
                    self.on_table_written(jobs[job])
        current = {m: a for m, a in months.items() if m not in touched} | live
        storage.commit(self.spark, f"{self.output_dir}/_commits", batch_id, months=json.dumps(current))
        # Readers of the commit before this one may still be at work, so its partitions go with the next one.
        for gone in self._replaced:
            for place in ["state", *[f"tables/{name}" for name in self.definitions]]:
                storage.remove_own_folder(self.spark, f"{self.output_dir}/{place}/{gone}")
        self._replaced = [f"{ATTEMPT}={months[m]}/{PARTITION}={m}" for m in touched if months.get(m) in self._own]


def month_rewrite(spark: SparkSession, events: DataFrame, initial_state: str | None, output_dir: str) -> MonthPartitionedModel:
    """Build the model of the initial state alone, then apply ``events`` one
    UTC arrival month at a time, rewriting only the creation months they change.

    The events are first dealt out by arrival month, so each is read once more
    and not again for every month."""
    model = MonthPartitionedModel(spark, output_dir)
    model.initialize(initial_state)
    months = [r[0] for r in events.select(utc_month(F.col("arrived_at")).alias("m")).where("m is not null").distinct().orderBy("m").collect()]
    dealt = storage.new_folder_in(output_dir, "arrivals")
    try:
        storage.write_parquet(events.withColumn("arrival_month", utc_month(F.col("arrived_at"))), dealt, ["arrival_month"])
        for number, month in enumerate(months):
            model.apply(spark.read.schema(events.schema).parquet(f"{dealt}/arrival_month={month}"), number)
    finally:
        storage.remove_own_folder(spark, dealt)
    return model


def order_model_month_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final fact with its creation month after monthly incremental writes."""
    out = storage.new_folder(spark, "month-rewrite")
    return month_rewrite(spark, order_events(spark, tables_dir), table_path(tables_dir, "order_state"), out).table("order_item")
