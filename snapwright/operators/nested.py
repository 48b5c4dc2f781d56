"""Packing, unpacking and unnesting of nested snapshots.

Unnesting uses ``posexplode`` so every child row carries its zero-based
position; with the parent key that position is a stable child key, and no
generated counter is needed. All of these are narrow: they never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pack(df: DataFrame, keep: list[str], name: str = "event", columns: list[str] | None = None) -> DataFrame:
    """``keep`` columns beside one struct holding ``columns`` (default all)."""
    cols = columns or df.columns
    return df.select(*keep, F.struct(*cols).alias(name))


def unpack(df: DataFrame, struct_col: str, keep: list[str] | None = None) -> DataFrame:
    """The fields of a struct column as top-level columns, after ``keep``."""
    return df.select(*(keep or []), f"{struct_col}.*")


def unnest(
    df: DataFrame,
    array_col: str | Column,
    keep: list[str | Column],
    element: str = "element",
    position: str = "position",
) -> DataFrame:
    """One row per array element, carrying ``keep`` parent columns, the
    element's zero-based ``position`` and the ``element`` itself. A null or
    empty array gives no row."""
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    return df.select(*keep, F.posexplode(arr).alias(position, element))


def count_elements(array_col: str | Column) -> Column:
    """Element count, 0 for a null array."""
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    return F.coalesce(F.array_size(arr), F.lit(0)).cast("int")


def slim(df: DataFrame, keep: list[str], fields: dict[str, list[str]] | None = None) -> DataFrame:
    """Only the columns a job reads: ``keep`` whole, and for each entry of
    ``fields`` only the named sub-fields of a struct column or of the
    elements of an array-of-struct column (rebuilt with ``arrays_zip``, which
    keeps positions, nulls and empty arrays). Parquet then reads just those
    nested fields, and the shuffle that follows carries just them. A slimmed
    struct is never null itself; its fields are."""
    cols = [F.col(c) for c in keep]
    for name, subs in (fields or {}).items():
        dtype = df.schema[name].dataType
        if isinstance(dtype, T.ArrayType):
            cols.append(F.arrays_zip(*[F.col(f"{name}.{f}") for f in subs]).alias(name))
        else:
            cols.append(F.struct(*[F.col(f"{name}.{f}").alias(f) for f in subs]).alias(name))
    return df.select(*cols)
