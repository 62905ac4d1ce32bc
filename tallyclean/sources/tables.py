"""Stored Parquet tables, read with column pruning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; only ``columns`` reach the scan."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
