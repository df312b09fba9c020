"""Locating the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.session import apply_defaults


def table_path(tables_dir: str, name: str) -> str:
    """Each table is stored as ``<tables_dir>/<name>.parquet`` (a file or a folder)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table; column pruning and filters reach the Parquet scan."""
    apply_defaults(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def stream_path(tables_dir: str, name: str) -> str:
    """A glob naming the same table for a file stream source, which needs a folder or glob."""
    return f"{tables_dir.rstrip('/')}/{name}.parq[u]et"
