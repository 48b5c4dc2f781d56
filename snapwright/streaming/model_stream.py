"""The streaming order model: every micro-batch upserts the state and rewrites
the creation months it changed, in the state and in every table
(``plans.month_rewrite``), or with ``by_month=False`` a whole new copy
(``plans.model_build.apply_and_commit``).

Each micro-batch writes under a fresh attempt and becomes current only when
its row is appended to the commit log; readers take the newest commit. A
micro-batch cut short is run again by Spark from its checkpoint under a new
attempt, and since the upsert is idempotent the result is the same whether or
not an earlier attempt had already committed. No watermark is used, so rows of
any lateness apply.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from snapwright.plans import model_build
from snapwright.plans.month_rewrite import PARTITION, MonthPartitionedModel
from snapwright.sources import storage
from snapwright.streaming.landing import read_landing, start


def current_table(spark: SparkSession, output_dir: str, name: str, user_tables: dict[str, Callable] | None = None) -> DataFrame:
    """A table as of the newest committed micro-batch; ``user_tables`` are the
    definitions that the stream was given."""
    last = storage.newest_commit(spark, output_dir)
    if last and "months" in last:
        return MonthPartitionedModel(spark, output_dir, user_tables).table(name).drop(PARTITION)
    return model_build.current_table(spark, output_dir, name)


def model_batch_function(
    output_dir: str,
    initial_state: str | None,
    on_table_written: Callable[[int, str], None] | None = None,
    keep_copies: int = 2,
    state_buckets: int | None = None,
    user_tables: dict[str, Callable] | None = None,
):
    """The ``foreachBatch`` function of the model stream that writes whole copies.

    Every micro-batch commits a complete copy; copies this run wrote are
    removed once ``keep_copies`` newer ones are committed, so storage stays
    bounded while readers of the previous copy can finish. The commit log is
    read once per run; afterwards the run knows its own last commit."""
    written: list[str] = []
    known: list[dict] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hook = (lambda name: on_table_written(batch_id, name)) if on_table_written else None
        last = known[-1] if known else None
        out = model_build.apply_and_commit(
            spark, batch, output_dir, initial_state, batch_id, hook, last, state_buckets, user_tables
        )
        known[:] = [{"state": out.state, "batch_id": out.batch_id}]
        written.append(out.folder)
        while len(written) > keep_copies:
            storage.remove_own_folder(spark, written.pop(0))

    return apply


def month_partitioned_batch_function(
    output_dir: str,
    initial_state: str | None,
    on_table_written: Callable[[int, str], None] | None = None,
    user_tables: dict[str, Callable] | None = None,
):
    """The ``foreachBatch`` function of the incremental model stream: each
    micro-batch sets its invalid rows aside and rewrites only the creation
    months of the orders it changes."""
    models: list[MonthPartitionedModel] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not models:  # one for the whole run, so that it can remove what it replaced
            models.append(MonthPartitionedModel(spark, output_dir, user_tables))
            models[0].initialize(initial_state)
        models[0].on_table_written = (lambda name: on_table_written(batch_id, name)) if on_table_written else None
        models[0].apply(batch, batch_id, f"{output_dir}/rejects/batch_id={batch_id}")

    return apply


def start_model_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    initial_state: str | None = None,
    max_files_per_trigger: int = 10,
    trigger_seconds: float | None = 30.0,
    on_table_written: Callable[[int, str], None] | None = None,
    by_month: bool = True,
    state_buckets: int | None = None,
    user_tables: dict[str, Callable] | None = None,
):
    """Start the model stream; returns the ``StreamingQuery``.

    ``trigger_seconds=None`` processes the files available now and stops.
    State and tables are partitioned by creation month, and each micro-batch
    rewrites only the months it changes. Without ``by_month`` it commits a whole
    new copy; ``state_buckets``, which implies that, stores the committed state
    bucketed by order id, so each micro-batch shuffles only its own candidates.
    ``user_tables`` (see ``order_model.definitions``) are written and committed
    with the eight tables."""
    stream = read_landing(spark, landing_dir, max_files_per_trigger)
    fn = (
        month_partitioned_batch_function(output_dir, initial_state, on_table_written, user_tables)
        if by_month and not state_buckets
        else model_batch_function(output_dir, initial_state, on_table_written, state_buckets=state_buckets, user_tables=user_tables)
    )
    writer = (
        stream.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint_dir)
    )
    return start(writer, trigger_seconds)
