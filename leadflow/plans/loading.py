"""Loading and cleaning jobs that write typed tables and quarantine bad rows.

Every table is a write-once unit (see :mod:`leadflow.sources.committed`):
rerunning a job after a stop finishes the missing tables and never writes
a row twice.  Each job returns a lazy DataFrame over what it wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.config import new_run_dir
from leadflow.operators.cleaning import clean_table, split_by_date_validity
from leadflow.schemas import DATE_COLUMNS, RAW_TABLES
from leadflow.sources.committed import read_unit, write_once
from leadflow.sources.tables import read_raw

# The call table is stored split by stage, so a file's column statistics let stage filters skip it.
SPLIT_BY = {"interactions": "lead_stage"}


def _quarantine_rows(name: str, rejected: DataFrame) -> DataFrame:
    """Rejected rows with their table name and every raw value as text."""
    return rejected.select(
        F.lit(name).alias("table_name"),
        F.to_json(F.struct(*[F.col(c) for c in rejected.columns])).alias("raw_values"),
    )


def _write_table(df: DataFrame, unit: str, name: str) -> None:
    """Store a table once.

    Folders are named by a copy of the split column: names cannot tell
    empty texts from null, nor texts of digits from numbers.
    """
    if name in SPLIT_BY:
        write_once(df.withColumn("split_folder", F.col(SPLIT_BY[name])), unit, ["split_folder"])
    else:
        write_once(df, unit)


def _read_stored(spark: SparkSession, unit: str, name: str) -> DataFrame:
    """A stored table with its columns back in schema order."""
    return read_unit(spark, unit).select(*RAW_TABLES[name].fieldNames())


def load_raw_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Read the five raw tables, parse date texts and write typed tables.

    Rows whose non-null date text is not a valid date go to
    ``out_dir/quarantine/<table>`` with their raw values; the rest go to
    ``out_dir/tables/<table>`` with dates parsed and nothing else changed.
    Returns one row per table: rows in the input, rows written and rows
    rejected, each counted where it stands, so that a lost row shows.
    """
    reports = []
    for name in RAW_TABLES:
        raw = read_raw(spark, data_dir, name)
        table_unit = f"{out_dir}/tables/{name}"
        quarantine_unit = f"{out_dir}/quarantine/{name}"
        if name in DATE_COLUMNS:
            kept, rejected = split_by_date_validity(raw, DATE_COLUMNS[name])
        else:
            kept, rejected = raw, raw.limit(0)
        _write_table(kept, table_unit, name)
        write_once(_quarantine_rows(name, rejected), quarantine_unit)
        places = {"rows_read": raw, "rows_written": read_unit(spark, table_unit), "rows_rejected": read_unit(spark, quarantine_unit)}
        rows = reduce(DataFrame.unionByName, [df.select(F.lit(place).alias("_place")) for place, df in places.items()])
        counts = rows.agg(*[F.count_if(F.col("_place") == place).alias(place) for place in places])
        reports.append(counts.select(F.lit(name).alias("table_name"), *places))
    return reduce(lambda a, b: a.unionByName(b), reports)


def write_cleaned_table(spark: SparkSession, data_dir: str, name: str, out_dir: str) -> DataFrame:
    """Clean one raw table, write it (and its quarantine) and return the stored rows."""
    cleaned, rejected = clean_table(name, read_raw(spark, data_dir, name))
    unit = f"{out_dir}/cleaned/{name}"
    _write_table(cleaned, unit, name)
    if rejected is not None:
        write_once(_quarantine_rows(name, rejected), f"{out_dir}/quarantine/{name}")
    return _read_stored(spark, unit, name).select(
        *[
            F.col(c).cast("date").alias(c) if c == DATE_COLUMNS.get(name) else F.col(c)
            for c in RAW_TABLES[name].fieldNames()
        ]
    )


def write_cleaned_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """All five cleaned tables, written once under ``out_dir/cleaned``."""
    return {name: write_cleaned_table(spark, data_dir, name, out_dir) for name in RAW_TABLES}


def cleaned_job(name: str):
    """The registered job that writes and returns one cleaned table."""

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return write_cleaned_table(spark, data_dir, name, new_run_dir(spark, f"cleaned_{name}"))

    job.__name__ = f"cleaned_{name}"
    job.__doc__ = f"Clean the raw {name} table, store it and return the stored rows."
    return job


cleaned_leads = cleaned_job("leads")
cleaned_demos = cleaned_job("demos")
cleaned_reasons = cleaned_job("reasons")
cleaned_assignments = cleaned_job("assignments")
cleaned_interactions = cleaned_job("interactions")


def load_raw_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tables into a fresh folder below the shared folder."""
    return load_raw_tables(spark, data_dir, new_run_dir(spark, "load_raw_tables"))


def as_date_text(df: DataFrame) -> DataFrame:
    """Stored date columns back to ``M/d/yyyy`` text, the form the analyses read."""
    return df.withColumns(
        {c: F.date_format(F.col(c), "M/d/yyyy") for c in df.columns if c in DATE_COLUMNS.values()}
    )

