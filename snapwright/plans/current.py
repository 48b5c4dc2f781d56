"""Current order snapshots read from a tables directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapwright.operators.latest import current_snapshots
from snapwright.operators.nested import slim
from snapwright.schema import ORDER_KEY
from snapwright.sources.tables import order_events


# Columns the snapshot order reads.
ORDERING_COLUMNS = ["file_name", "arrived_at", ORDER_KEY, "dat_atui", "num_ulti_vers_sist"]


def current_orders(
    spark: SparkSession, tables_dir: str, keep: list[str] | None = None, fields: dict[str, list[str]] | None = None
) -> DataFrame:
    """The current snapshot of every order in ``order_events``.

    With ``keep`` and/or ``fields`` only those columns (and nested fields)
    are read and carried through the shuffle, besides the ordering columns."""
    events = order_events(spark, tables_dir)
    if keep is not None or fields is not None:
        extra = [c for c in (keep or []) if c not in ORDERING_COLUMNS]
        events = slim(events, ORDERING_COLUMNS + extra, fields)
    return current_snapshots(events)
