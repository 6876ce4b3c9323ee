"""Readers for landed inputs and warehouse tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from traction.schemas import ALL_TABLES


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read a table at ``path`` with a declared schema (no inference)."""
    return spark.read.format(fmt).schema(schema).load(path)


def read_landed(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read the table ``name`` stored as ``<base_dir>/<name>.<fmt>`` with its declared schema."""
    return read_table(spark, f"{base_dir.rstrip('/')}/{name}.{fmt}", ALL_TABLES[name], fmt)
