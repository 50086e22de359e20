"""Reading the raw funnel tables from a folder of Parquet files.

Each table is read with its declared schema, so Spark never infers types
and a file whose columns do not match fails at scan time.  The scans are
lazy: Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table, ``{data_dir}/{name}.parquet``, with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All five raw tables keyed by name."""
    return {name: read_raw(spark, data_dir, name) for name in RAW_TABLES}
