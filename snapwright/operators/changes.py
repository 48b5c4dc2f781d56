"""The difference between two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def change_set(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """What turns ``old`` into ``new``, both with one row per ``keys`` and the
    same columns: a row for each key that differs, with ``change``. For an
    'insert' or 'update' it holds the new row, for a 'delete' the old one. Rows
    equal in every column (null equals null) are left out."""
    sides = [df.select(*keys, F.struct(*new.columns).alias(name)) for name, df in (("_old", old), ("_new", new))]
    both = sides[0].join(sides[1], keys, "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    change = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")
    return both.select(change.alias("change"), F.coalesce("_new", "_old").alias("_row")).select("_row.*", "change")


def apply_changes(old: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """``old`` with the ``changes`` merged in."""
    current = changes.where("change != 'delete'").select(old.columns)
    return old.join(changes.select(keys), keys, "left_anti").select(old.columns).unionByName(current)
