"""Column expressions shared by every job."""

from snapwright.functions.keys import line_id, stable_key
from snapwright.functions.ordering import SNAPSHOT_ORDER, snapshot_order, version_number
from snapwright.functions.time import (
    ISO_INSTANT_PATTERN,
    hours_between,
    parse_instant,
    utc_date,
    utc_month,
    whole_seconds_between,
)

__all__ = [
    "ISO_INSTANT_PATTERN",
    "SNAPSHOT_ORDER",
    "hours_between",
    "line_id",
    "parse_instant",
    "snapshot_order",
    "stable_key",
    "utc_date",
    "utc_month",
    "version_number",
    "whole_seconds_between",
]
