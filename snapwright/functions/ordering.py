"""The total order that decides which snapshot of an entity is current.

Snapshots compare by event time, then by the version read as an integer
(absent or non-numeric lowest), then by arrival time, then by file name. The
access token and every other payload field never take part, so the winner does
not depend on arrival order, batching or struct field order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column names the ordering reads, most significant first.
SNAPSHOT_ORDER = ["event_time", "version_number", "arrived_at", "file_name"]


def version_number(text: Column | str) -> Column:
    """The version text as a whole number; null when absent or not an integer.
    Numbers of more than 38 digits count as the greatest (or least) of 38."""
    c = F.col(text) if isinstance(text, str) else text
    number = c.try_cast("decimal(38,0)")
    beyond = F.when(c.startswith("-"), "-" + "9" * 38).otherwise("9" * 38).cast("decimal(38,0)")
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), F.coalesce(number, beyond))


def snapshot_order(columns: list[str] | None = None) -> list[Column]:
    """Sort expressions putting the current snapshot first (nulls lowest)."""
    return [F.col(c).desc_nulls_last() for c in (columns or SNAPSHOT_ORDER)]
