"""Stable surrogate keys derived from content.

A key is the SHA-256 of the JSON array of its parts as text, so it is the same
across runs, partitionings and engines, and parts can never run together the
way a plain concatenation does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_key(*parts: Column | str) -> Column:
    cols = [(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts]
    return F.sha2(F.to_json(F.array(*cols)), 256)


def line_id(order_id: Column | str, sku: Column | str) -> Column:
    """The fact's historical id: order id followed by SKU, no separator; null
    if either is null. Not unique (see the id-collision report)."""
    o = F.col(order_id) if isinstance(order_id, str) else order_id
    s = F.col(sku) if isinstance(sku, str) else sku
    return F.concat(o, s)
