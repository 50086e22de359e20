"""Load a folder of CSV exports of the raw tables into typed stored tables.

Exports of one table may order its columns differently, so every file's
own header decides which value belongs to which column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from leadflow.operators.profiling import value_counts
from leadflow.schemas import RAW_TABLES
from leadflow.sources.committed import read_unit, write_once
from leadflow.sources.files import read_csv


def files_by_header(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files below a folder, grouped by the column names in their first line."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True).load(folder)
    found: dict[tuple[str, ...], list[str]] = {}
    for row in listed.select("path").orderBy("path").toLocalIterator():
        header = spark.read.options(header=True, multiLine=True, escape='"').csv(row.path).columns
        found.setdefault(tuple(header), []).append(row.path)
    return found


def read_exports(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All rows of a table's CSV files, with the columns of ``schema``; empty text becomes null.

    A header that lacks a column, repeats one or has an unknown one fails
    the load before any row is read.  Fields may hold commas, quotes and
    line breaks; because of the latter each file is read by one task.
    """
    files = files_by_header(spark, folder)
    for header, paths in files.items():
        if sorted(header) != sorted(schema.fieldNames()):
            raise ValueError(f"{paths[0]}: expected the columns {schema.fieldNames()}, found {list(header)}")
    if not files:
        raise FileNotFoundError(f"no CSV files in {folder}")
    parts = [read_csv(spark, paths, StructType([schema[name] for name in header]), multi_line=True) for header, paths in files.items()]
    values = [F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema]
    return reduce(DataFrame.unionByName, parts).select(*values)


def load_export_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Store the five tables of ``folder/<table>/*.csv`` below ``out_dir``; return what every stored column holds.

    All headers are checked before the first table is written.
    """
    tables = {name: read_exports(spark, f"{folder}/{name}", schema) for name, schema in RAW_TABLES.items()}
    for name, df in tables.items():
        write_once(df, f"{out_dir}/{name}")
    stored = {name: read_unit(spark, f"{out_dir}/{name}") for name in tables}
    columns = spark.createDataFrame([(name, c) for name, df in stored.items() for c in df.columns], "table_name string, column_name string")
    counts = columns.join(value_counts(stored), ["table_name", "column_name"], "left").na.fill(0)
    return counts.select("table_name", "column_name", "n_rows", (F.col("n_rows") - F.col("n_null")).alias("n_filled"), "n_distinct")
