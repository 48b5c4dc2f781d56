"""Stored Parquet tables, addressed as ``{tables_dir}/{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per received event file: file_name, arrived_at and the event."""
    return read_table(spark, tables_dir, "order_events")


def order_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored state: one row per order with its snapshot struct."""
    return read_table(spark, tables_dir, "order_state")


def event_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landing files: file_name, arrived_at and the file's text."""
    return read_table(spark, tables_dir, "event_files")
