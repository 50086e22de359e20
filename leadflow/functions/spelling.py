"""Spellings that name the same thing: equal after Unicode composition, trimming and ignoring case."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Rare spellings are broadcast to the rows when there are at most this many.
BROADCAST_SPELLINGS = 50_000


@F.pandas_udf(StringType())
def folded(values: pd.Series) -> pd.Series:
    """The form that all spellings of a value share; Spark has no function for Unicode composition."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


def rare_spellings(df: DataFrame, columns: list[str]) -> DataFrame:
    """column_name, value and ``shown``, its commonest spelling, for the values that are spelled otherwise.

    Values are counted first, so only distinct ones pass through Python.
    """
    values = df.select(*columns).unpivot([], columns, "column_name", "value").where(F.col("value").isNotNull())
    counts = values.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    same = Window.partitionBy("column_name", folded(F.col("value"))).orderBy(F.desc("n"), "value")
    return counts.withColumn("shown", F.first("value").over(same)).where("value != shown").drop("n")


def with_one_spelling(df: DataFrame, columns: list[str], broadcast_spellings: int = BROADCAST_SPELLINGS) -> DataFrame:
    """Replace each value of the columns by the spelling that most rows have (ties: the smallest)."""
    rare = rare_spellings(df, columns)
    few = rare.limit(broadcast_spellings + 1).collect()
    if len(few) <= broadcast_spellings:
        rare = F.broadcast(df.sparkSession.createDataFrame(few, rare.schema))
    for c in columns:
        own = rare.where(F.col("column_name") == c).select(F.col("value").alias("_value"), "shown")
        df = df.join(own, F.col(c) == F.col("_value"), "left").withColumn(c, F.coalesce("shown", c)).drop("_value", "shown")
    return df


def commonest(column: str) -> Column:
    """Aggregate: the commonest non-null value, ties to the smallest."""
    return F.mode(column, deterministic=True).alias(column)
