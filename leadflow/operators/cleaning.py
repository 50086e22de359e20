"""Cleaning: range filters, value repairs, outlier imputation and date parsing.

Nothing here removes duplicates: the analyses count rows as they arrive,
and a plain count and a distinct count of the same data differ on
purpose.  Rows whose date text cannot be read are split off for
quarantine rather than dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.dates import is_rejected_date_text, parse_date_text
from leadflow.functions.text import canonical_reason
from leadflow.operators.funnel import education_group
from leadflow.schemas import DATE_COLUMNS, REASON_COLUMNS


def in_range(df: DataFrame, col: str, upper: float, inclusive: bool = True) -> DataFrame:
    """Rows whose ``col`` is at most ``upper`` (strictly below when not inclusive)."""
    c = F.col(col)
    return df.where(c <= upper if inclusive else c < upper)


def out_of_range(df: DataFrame, col: str, upper: float) -> DataFrame:
    """Rows whose ``col`` is above ``upper``, listed for repair."""
    return df.where(F.col(col) > upper)


def replace_values(df: DataFrame, col: str, mapping: dict) -> DataFrame:
    """Replace listed values of one column; every other value is kept."""
    expr = F.col(col)
    for old, new in mapping.items():
        expr = F.when(F.col(col) == old, F.lit(new)).otherwise(expr)
    return df.withColumn(col, expr.cast(df.schema[col].dataType))


# Group means are broadcast to the rows when there are at most this many
# groups (a few megabytes); beyond that the join back is salted.
BROADCAST_GROUPS = 100_000
# Copies of each group's mean in the salted join; rows of one group
# spread over this many join partitions.
IMPUTE_SALTS = 64


def impute_group_mean(df: DataFrame, col: str, by: str, donor: Column, outlier: Column,
                      salts: int = IMPUTE_SALTS, broadcast_groups: int = BROADCAST_GROUPS) -> DataFrame:
    """Replace each outlier by the rounded mean of the donors of its group.

    Donor means are taken over all donor rows of the group (duplicates
    included) and rounded half away from zero.  An outlier whose group is
    null or has no donor becomes null; non-outliers are unchanged.

    Groups are few and large (a language, an education).  The means are
    worked out first: up to ``broadcast_groups`` of them are fetched and
    broadcast, so the rows are never shuffled; above it the join back is
    salted: each mean is copied ``salts`` times and every row picks one copy
    by a hash of its values, which spreads one group over ``salts`` join
    partitions instead of one.
    """
    means = (
        df.where(donor & F.col(col).isNotNull() & F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.round(F.avg(col)).cast(df.schema[col].dataType).alias("_donor_mean"))
    )
    columns = df.columns
    flagged = df.withColumn("_outlier", F.coalesce(outlier, F.lit(False)))
    fetched = means.limit(broadcast_groups + 1).toArrow()
    if fetched.num_rows <= broadcast_groups:
        joined = flagged.join(F.broadcast(df.sparkSession.createDataFrame(fetched, means.schema)), by, "left")
    else:
        copies = means.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        salted = flagged.withColumn("_salt", F.pmod(F.xxhash64(*columns), F.lit(salts)).cast("int"))
        joined = salted.join(copies, [by, "_salt"], "left")
    return joined.select(
        *[
            F.when(F.col("_outlier"), F.col("_donor_mean")).otherwise(F.col(c)).alias(c)
            if c == col
            else F.col(c)
            for c in columns
        ]
    )


def impute_watch(demos: DataFrame) -> DataFrame:
    """Watched percentages above 100 take the rounded mean below 100 of their language."""
    wp = F.col("watched_percentage")
    return impute_group_mean(demos, "watched_percentage", "language", wp < 100, wp > 100)


def impute_ages(leads: DataFrame) -> DataFrame:
    """Ages above 25 take the rounded mean age (25 or less) of their education."""
    age = F.col("age")
    return impute_group_mean(leads, "age", "current_education", age <= 25, age > 25)


def with_education_group(leads: DataFrame) -> DataFrame:
    """Adds ``education_group``: Job Seekers, B.Tech or Others."""
    return leads.withColumn("education_group", education_group(F.col("current_education")))


def parse_dates(df: DataFrame, cols: list[str]) -> DataFrame:
    """Turn date texts into dates, leniently: unreadable text becomes null."""
    return df.withColumns({c: parse_date_text(F.col(c)) for c in cols})


def split_by_date_validity(df: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
    """(rows to keep with the date parsed, rejected rows with their raw text)."""
    rejected = is_rejected_date_text(F.col(col))
    kept = df.where(~rejected).withColumn(col, parse_date_text(F.col(col)))
    return kept, df.where(rejected)


def merge_reason_spellings(reasons: DataFrame) -> DataFrame:
    """Every spelling of the affordability reason becomes exactly "Can't afford"."""
    return reasons.withColumns({c: canonical_reason(F.col(c)) for c in REASON_COLUMNS})


def clean_table(name: str, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The cleaning of one raw table: (cleaned rows, quarantined rows or None)."""
    if name == "leads":
        return impute_ages(df), None
    if name == "reasons":
        return merge_reason_spellings(df), None
    date_col = DATE_COLUMNS[name]
    if name == "demos":
        # Donor means come from all raw rows, so impute before the split.
        df = impute_watch(df)
    return split_by_date_validity(df, date_col)


# Reference SQL (DuckDB) over the raw tables.
_VALID_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
)


def valid_date_sql(col: str) -> str:
    """DuckDB SQL for the date a valid text names, else null."""
    return _VALID_DATE_SQL.format(c=col)


LEAD_COLUMNS_SQL = "lead_id, age, gender, current_city, current_education, parent_occupation, lead_gen_source"
VALID_AGES_SQL = f"SELECT {LEAD_COLUMNS_SQL} FROM leads WHERE age <= 25"
AGE_OUTLIERS_SQL = f"SELECT {LEAD_COLUMNS_SQL} FROM leads WHERE age > 25"
VALID_WATCH_SQL = "SELECT * FROM demos WHERE watched_percentage < 100"
WATCH_OUTLIERS_SQL = "SELECT * FROM demos WHERE watched_percentage > 100"
REPLACE_AGES_SQL = (
    "SELECT lead_id, CAST(CASE age WHEN 211 THEN 21 WHEN 116 THEN 16 ELSE age END AS INTEGER) AS age, "
    "gender, current_city, current_education, parent_occupation, lead_gen_source FROM leads"
)
REPLACE_WATCH_SQL = (
    "SELECT lead_id, demo_watched_date, language, CAST(CASE watched_percentage WHEN 510 THEN 55 "
    "WHEN 233 THEN 50 ELSE watched_percentage END AS INTEGER) AS watched_percentage FROM demos"
)
IMPUTE_OUTLIERS_SQL = """
WITH m AS (SELECT language, round(avg(watched_percentage)) AS mean_wp FROM demos
           WHERE watched_percentage < 100 AND language IS NOT NULL GROUP BY language)
SELECT d.lead_id, d.demo_watched_date, d.language,
       CAST(CASE WHEN d.watched_percentage > 100 THEN m.mean_wp ELSE d.watched_percentage END AS INTEGER)
         AS watched_percentage
FROM demos d LEFT JOIN m ON d.language = m.language
"""
CLEANED_LEADS_SQL = """
WITH m AS (SELECT current_education, round(avg(age)) AS mean_age FROM leads
           WHERE age <= 25 AND current_education IS NOT NULL GROUP BY current_education)
SELECT l.lead_id, CAST(CASE WHEN l.age > 25 THEN m.mean_age ELSE l.age END AS INTEGER) AS age,
       l.gender, l.current_city, l.current_education, l.parent_occupation, l.lead_gen_source
FROM leads l LEFT JOIN m ON l.current_education = m.current_education
"""
EDUCATION_GROUPS_SQL = f"""
SELECT {LEAD_COLUMNS_SQL},
       CASE WHEN current_education = 'Looking for Job' THEN 'Job Seekers'
            WHEN current_education = 'B.Tech' THEN 'B.Tech' ELSE 'Others' END AS education_group
FROM leads
"""
PARSE_DATES_SQL = (
    f"SELECT lead_id, {valid_date_sql('demo_watched_date')} AS demo_watched_date, "
    "language, watched_percentage FROM demos"
)
CLEANED_DEMOS_SQL = f"""
WITH m AS (SELECT language, round(avg(watched_percentage)) AS mean_wp FROM demos
           WHERE watched_percentage < 100 AND language IS NOT NULL GROUP BY language)
SELECT d.lead_id, {valid_date_sql('d.demo_watched_date')} AS demo_watched_date, d.language,
       CAST(CASE WHEN d.watched_percentage > 100 THEN m.mean_wp ELSE d.watched_percentage END AS INTEGER)
         AS watched_percentage
FROM demos d LEFT JOIN m ON d.language = m.language
WHERE d.demo_watched_date IS NULL OR {valid_date_sql('d.demo_watched_date')} IS NOT NULL
"""
_FOLD_SQL = (
    "CASE WHEN lower(replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '’', ''''))"
    " IN ('can''t afford', 'cannot afford') THEN 'Can''t afford' ELSE {c} END"
)


def canonical_reason_sql(col: str) -> str:
    """DuckDB SQL for the merged spelling of a reason value."""
    return _FOLD_SQL.format(c=col)


CLEANED_REASONS_SQL = f"""
SELECT lead_id,
       {canonical_reason_sql('reasons_for_not_interested_in_demo')} AS reasons_for_not_interested_in_demo,
       {canonical_reason_sql('reasons_for_not_interested_to_consider')} AS reasons_for_not_interested_to_consider,
       {canonical_reason_sql('reasons_for_not_interested_to_convert')} AS reasons_for_not_interested_to_convert
FROM reasons
"""
CLEANED_ASSIGNMENTS_SQL = f"""
SELECT snr_sm_id, jnr_sm_id, {valid_date_sql('assigned_date')} AS assigned_date, cycle, lead_id
FROM assignments
WHERE assigned_date IS NULL OR {valid_date_sql('assigned_date')} IS NOT NULL
"""
CLEANED_INTERACTIONS_SQL = f"""
SELECT call_id, lead_id, lead_stage, {valid_date_sql('call_done_date')} AS call_done_date,
       call_status, call_reason, logged_at
FROM interactions
WHERE call_done_date IS NULL OR {valid_date_sql('call_done_date')} IS NOT NULL
"""
