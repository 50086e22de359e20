"""Lead volumes and simple means per segment.

Counts of rows are plain ``count(lead_id)`` (repeated ids count each
time), counts of leads are distinct.  All are partial aggregations, so the
data is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.operators.cleaning import replace_values

# Known typing errors in age and the values they stand for.
AGE_REPAIRS = {211: 21, 116: 16}


def total_leads(leads: DataFrame) -> DataFrame:
    """Lead rows with a lead id, not distinct."""
    return leads.agg(F.count("lead_id").alias("total_leads"))


def rows_by(df: DataFrame, by: str, name: str = "total_leads", dropna: bool = True) -> DataFrame:
    """Rows with a lead id per value of ``by``; null values dropped unless ``dropna`` is false."""
    source = df.where(F.col(by).isNotNull()) if dropna else df
    return source.groupBy(by).agg(F.count("lead_id").alias(name))


def distinct_leads_by(df: DataFrame, by: str, name: str = "total_leads") -> DataFrame:
    """Distinct lead ids per non-null value of ``by``."""
    return df.where(F.col(by).isNotNull()).groupBy(by).agg(F.count_distinct("lead_id").alias(name))


def leads_by_age(leads: DataFrame) -> DataFrame:
    """Lead rows per age after the two hand repairs."""
    return rows_by(replace_values(leads, "age", AGE_REPAIRS), "age")


def group_mean(df: DataFrame, value: str, by: str, name: str) -> DataFrame:
    """Mean of ``value`` per non-null ``by``."""
    return df.where(F.col(by).isNotNull()).groupBy(by).agg(F.avg(value).alias(name))


def mean_age_by_education(leads: DataFrame) -> DataFrame:
    """Mean age per education over plausible ages (25 or less)."""
    return group_mean(leads.where(F.col("age") <= 25), "age", "current_education", "mean_age")


def mean_watch_by_language(demos: DataFrame) -> DataFrame:
    """Mean watched percentage per language over values strictly below 100."""
    return group_mean(
        demos.where(F.col("watched_percentage") < 100),
        "watched_percentage",
        "language",
        "mean_watched_percentage",
    )


# Reference SQL (DuckDB) over the raw tables.
TOTAL_LEADS_SQL = "SELECT count(lead_id) AS total_leads FROM leads"


def _rows_by_sql(table: str, col: str) -> str:
    return (
        f"SELECT {col}, count(lead_id) AS total_leads FROM {table} "
        f"WHERE {col} IS NOT NULL GROUP BY {col}"
    )


LEADS_BY_SOURCE_SQL = _rows_by_sql("leads", "lead_gen_source")
LEADS_BY_EDUCATION_SQL = _rows_by_sql("leads", "current_education")
LEADS_BY_GENDER_SQL = _rows_by_sql("leads", "gender")
LEADS_BY_AGE_SQL = """
SELECT age, count(lead_id) AS total_leads
FROM (SELECT lead_id, CASE age WHEN 211 THEN 21 WHEN 116 THEN 16 ELSE age END AS age FROM leads)
WHERE age IS NOT NULL GROUP BY age
"""
LEADS_PER_CYCLE_SQL = "SELECT cycle, count(lead_id) AS total_leads FROM assignments GROUP BY cycle"
DISTINCT_LEADS_PER_CYCLE_SQL = (
    "SELECT cycle, count(DISTINCT lead_id) AS total_leads FROM assignments "
    "WHERE cycle IS NOT NULL GROUP BY cycle"
)
MEAN_AGE_BY_EDUCATION_SQL = (
    "SELECT current_education, avg(age) AS mean_age FROM leads "
    "WHERE age <= 25 AND current_education IS NOT NULL GROUP BY 1"
)
MEAN_WATCH_BY_LANGUAGE_SQL = (
    "SELECT language, avg(watched_percentage) AS mean_watched_percentage FROM demos "
    "WHERE watched_percentage < 100 AND language IS NOT NULL GROUP BY 1"
)
