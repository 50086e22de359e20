"""Named tables: append a frame to a table and read a table back by name.

Without a database URL the table lives in the session catalog as an
external Parquet table at ``path``; with a JDBC URL the frame goes to that
database.  Appending never overwrites: loading the same rows twice stores
them twice, as a plain append to a database table does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    name: str,
    mode: str = "append",
    path: str | None = None,
    url: str | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Append (or write with ``mode``) ``df`` to the table ``name``, creating it when absent."""
    if url:
        df.write.jdbc(url, name, mode=mode, properties=properties or {})
        return
    writer = df.write.mode(mode).format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def read_table(
    spark: SparkSession, name: str, url: str | None = None, properties: dict[str, str] | None = None
) -> DataFrame:
    """Read the table ``name`` from the session catalog or a JDBC database."""
    if url:
        return spark.read.jdbc(url, name, properties=properties or {})
    return spark.table(name)
