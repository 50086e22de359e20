"""Text exports: headed CSV files read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read headed CSV text with ``schema``; empty fields become null.

    Quotes inside quoted fields are doubled, as spreadsheets write them.
    The header must name the columns in schema order, and a line that does
    not fit the schema fails the read (``FAILFAST``).  ``multi_line`` allows
    line breaks inside quoted fields; each file is then read by one task.  Timestamps are
    read as UTC ``yyyy-MM-dd HH:mm:ss`` with an optional fraction.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV text that :func:`read_csv` reads back unchanged.

    Spaces around values are kept (Spark trims them by default when writing).
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("timeZone", "UTC")
        .csv(path)
    )
