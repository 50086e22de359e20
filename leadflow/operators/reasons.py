"""Drop-out reasons: how often each reason is given, overall and per segment.

Segment breakdowns pair every reason row with every lead row of the same
``lead_id`` (repeated ids multiply, as in an inner join), and count pairs.
Both sides carry about one row per lead, so the join is a plain
sort-merge (or, when adaptive execution measures one side as small, a
broadcast) on ``lead_id`` without hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.metrics import pct, ratio_pct_sql
from leadflow.functions.spread import spread
from leadflow.functions.text import AFFORDABILITY_REASON, canonical_reason
from leadflow.operators.cleaning import CLEANED_LEADS_SQL, CLEANED_REASONS_SQL, canonical_reason_sql, impute_ages
from leadflow.schemas import REASON_COLUMNS

DEMO = "reasons_for_not_interested_in_demo"
CONSIDER = "reasons_for_not_interested_to_consider"
CONVERT = "reasons_for_not_interested_to_convert"


def reason_counts(reasons: DataFrame, reason: str, name: str = "total_leads") -> DataFrame:
    """Rows with a lead id per non-null value of one reason column."""
    return (
        reasons.where(F.col(reason).isNotNull())
        .groupBy(reason)
        .agg(F.count("lead_id").alias(name))
    )


def reasons_by(reasons: DataFrame, leads: DataFrame, reason: str, segment: str) -> DataFrame:
    """Reason counts per segment of the lead table, counting joined pairs.

    A null segment value forms its own group.
    """
    given = spread(reasons.where(F.col(reason).isNotNull()).select("lead_id", reason), "lead_id")
    pairs = given.join(leads.select("lead_id", segment), "lead_id")
    return pairs.groupBy(segment, reason).agg(F.count("lead_id").alias("total_leads"))


def reasons_by_cleaned_age(reasons: DataFrame, leads: DataFrame, reason: str) -> DataFrame:
    """Reason counts per age, with implausible ages imputed first."""
    return reasons_by(reasons, impute_ages(leads), reason, "age")


def reason_share_by(reasons: DataFrame, leads: DataFrame, reason: str, segment: str) -> DataFrame:
    """Distinct leads per (segment, reason) as a share of the segment's total.

    The window sums a handful of rows per segment after aggregation, so it
    works on small groups whatever the input size.
    """
    counts = (
        reasons.where(F.col(reason).isNotNull())
        .select("lead_id", F.col(reason).alias("reason"))
        .join(leads.select("lead_id", segment), "lead_id")
        .groupBy(segment, "reason")
        .agg(F.count_distinct("lead_id").alias("leads_count"))
    )
    total = F.sum("leads_count").over(Window.partitionBy(segment))
    return counts.withColumn("percentage_contribution", pct(F.col("leads_count"), total))


def recoverable_by_reason(reasons: DataFrame, reason_value: str = AFFORDABILITY_REASON) -> DataFrame:
    """Distinct leads citing ``reason_value`` exactly in any of the three columns."""
    cited = F.lit(False)
    for c in REASON_COLUMNS:
        cited = cited | F.coalesce(F.col(c) == reason_value, F.lit(False))
    return reasons.where(cited).agg(F.count_distinct("lead_id").alias("potential_conversions"))


def reason_variants(reasons: DataFrame) -> DataFrame:
    """Each raw reason value per column with its merged spelling and row count."""
    long = reasons.unpivot("lead_id", REASON_COLUMNS, "column_name", "raw_value")
    return (
        long.where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("canonical_value", canonical_reason(F.col("raw_value")))
        .select("column_name", "raw_value", "canonical_value", "n_rows")
    )


# Reference SQL (DuckDB) over the raw tables.
def _reason_counts_sql(reason: str, name: str = "total_leads") -> str:
    return (
        f"SELECT {reason}, count(lead_id) AS {name} FROM reasons "
        f"WHERE {reason} IS NOT NULL GROUP BY {reason}"
    )


def _reasons_by_sql(reason: str, segment: str, leads: str = "leads") -> str:
    return (
        f"SELECT l.{segment}, r.{reason}, count(r.lead_id) AS total_leads "
        f"FROM reasons r JOIN {leads} l ON r.lead_id = l.lead_id "
        f"WHERE r.{reason} IS NOT NULL GROUP BY 1, 2"
    )


_CLEANED_AGES_SQL = """(
  SELECT l.lead_id, CAST(CASE WHEN l.age > 25 THEN m.mean_age ELSE l.age END AS INTEGER) AS age
  FROM leads l LEFT JOIN (SELECT current_education, round(avg(age)) AS mean_age FROM leads
                          WHERE age <= 25 AND current_education IS NOT NULL GROUP BY 1) m
    ON l.current_education = m.current_education)"""

DEMO_REASONS_SQL = _reason_counts_sql(DEMO)
CONSIDER_REASONS_SQL = _reason_counts_sql(CONSIDER, "total_leads_not_interested_to_consider")
CONVERT_REASONS_SQL = _reason_counts_sql(CONVERT)
DEMO_REASONS_BY_EDUCATION_SQL = _reasons_by_sql(DEMO, "current_education")
DEMO_REASONS_BY_AGE_SQL = _reasons_by_sql(DEMO, "age", _CLEANED_AGES_SQL)
DEMO_REASONS_BY_CITY_SQL = _reasons_by_sql(DEMO, "current_city")
DEMO_REASONS_BY_SOURCE_SQL = _reasons_by_sql(DEMO, "lead_gen_source")
CONSIDER_REASONS_BY_EDUCATION_SQL = _reasons_by_sql(CONSIDER, "current_education")
CONSIDER_REASONS_BY_AGE_SQL = _reasons_by_sql(CONSIDER, "age", _CLEANED_AGES_SQL)
CONSIDER_REASONS_BY_CITY_SQL = _reasons_by_sql(CONSIDER, "current_city")
CONVERT_REASONS_BY_EDUCATION_SQL = _reasons_by_sql(CONVERT, "current_education")
CONVERT_REASONS_BY_AGE_SQL = _reasons_by_sql(CONVERT, "age", _CLEANED_AGES_SQL)
CONVERT_REASONS_BY_CITY_SQL = _reasons_by_sql(CONVERT, "current_city")

REASON_SHARE_BY_EDUCATION_SQL = f"""
WITH c AS (
  SELECT l.current_education, r.{DEMO} AS reason, count(DISTINCT r.lead_id) AS leads_count
  FROM reasons r JOIN leads l ON r.lead_id = l.lead_id
  WHERE r.{DEMO} IS NOT NULL GROUP BY 1, 2),
     s AS (SELECT *, sum(leads_count) OVER (PARTITION BY current_education) AS total FROM c)
SELECT current_education, reason, CAST(leads_count AS BIGINT) AS leads_count,
       {ratio_pct_sql('leads_count', 'total')} AS percentage_contribution
FROM s
"""

RECOVERABLE_BY_REASON_SQL = f"""
SELECT count(DISTINCT lead_id) AS potential_conversions FROM reasons
WHERE {DEMO} = 'Can''t afford' OR {CONSIDER} = 'Can''t afford' OR {CONVERT} = 'Can''t afford'
"""

REASON_VARIANTS_SQL = f"""
WITH l AS (
  SELECT '{DEMO}' AS column_name, {DEMO} AS raw_value FROM reasons
  UNION ALL SELECT '{CONSIDER}', {CONSIDER} FROM reasons
  UNION ALL SELECT '{CONVERT}', {CONVERT} FROM reasons)
SELECT column_name, raw_value, {canonical_reason_sql('raw_value')} AS canonical_value,
       count(*) AS n_rows
FROM l WHERE raw_value IS NOT NULL GROUP BY column_name, raw_value
"""


def reasons_by_cycle(reasons: DataFrame, assignments: DataFrame) -> DataFrame:
    """Distinct leads per (assignment cycle, stage, merged reason).

    Reasons are taken with the affordability spellings merged; each of the
    three reason columns is a stage (demo, consider, convert).  A lead
    assigned in two cycles counts in both; null cycles are left out.
    """
    stage_names = {DEMO: "demo", CONSIDER: "consider", CONVERT: "convert"}
    long = spread(reasons.select("lead_id", *stage_names), "lead_id").select(
        "lead_id",
        F.explode(F.array(*[
            F.struct(F.lit(stage).alias("stage"), canonical_reason(F.col(c)).alias("reason"))
            for c, stage in stage_names.items()
        ])).alias("r"),
    ).where(F.col("r.reason").isNotNull()).select("lead_id", "r.stage", "r.reason").distinct()
    cycles = spread(assignments.where(F.col("cycle").isNotNull()).select("cycle", "lead_id"), "lead_id").distinct()
    return long.join(cycles, "lead_id").groupBy("cycle", "stage", "reason").agg(
        F.count("*").alias("n_leads")
    )


REASONS_BY_CYCLE_SQL = f"""
WITH l AS (
  SELECT DISTINCT lead_id, 'demo' AS stage, {canonical_reason_sql(DEMO)} AS reason FROM reasons
  UNION SELECT DISTINCT lead_id, 'consider', {canonical_reason_sql(CONSIDER)} FROM reasons
  UNION SELECT DISTINCT lead_id, 'convert', {canonical_reason_sql(CONVERT)} FROM reasons),
     c AS (SELECT DISTINCT cycle, lead_id FROM assignments WHERE cycle IS NOT NULL)
SELECT c.cycle, l.stage, l.reason, count(*) AS n_leads
FROM l JOIN c ON l.lead_id = c.lead_id WHERE l.reason IS NOT NULL GROUP BY 1, 2, 3
"""


SEGMENTS = ["age", "current_city", "current_education", "lead_gen_source"]


def top_reasons(reasons: DataFrame, leads: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` reasons by distinct leads per stage, over all leads and within each value of the segments.

    Takes cleaned tables.  ``share`` is the percentage of the group's leads
    with any reason at that stage.
    """
    stages = {"demo": DEMO, "consider": CONSIDER, "convert": CONVERT}
    entries = F.array(*[F.struct(F.lit(stage).alias("stage"), F.col(column).alias("reason")) for stage, column in stages.items()])
    given = reasons.where("lead_id IS NOT NULL").select("lead_id", F.inline(entries)).where("reason IS NOT NULL").distinct()
    values = F.array(*[F.struct(F.lit(name).alias("segment"), F.col(name).cast("string").alias("segment_value")) for name in SEGMENTS])
    members = leads.select("lead_id", F.inline(values)).distinct()
    everyone = given.select("*", F.lit("all").alias("segment"), F.lit(None).cast("string").alias("segment_value"))
    placed = everyone.unionByName(given.join(members, "lead_id"))

    group = ["stage", "segment", "segment_value"]
    counts = placed.groupBy(*group, "reason").agg(F.count(F.lit(1)).alias("n_leads"))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("n_leads"), "reason"))
    ranked = counts.withColumn("reason_rank", rank).where(F.col("reason_rank") <= top)
    totals = placed.select(*group, "lead_id").distinct().groupBy(*group).agg(F.count(F.lit(1)).alias("n_any"))
    same = [ranked[c].eqNullSafe(totals[c]) for c in group]
    return ranked.join(totals, same).select(*[ranked[c] for c in group], "reason_rank", "reason", "n_leads", pct(F.col("n_leads"), F.col("n_any")).alias("share"))


_SEGMENT_ROWS_SQL = " UNION ".join(f"SELECT lead_id, '{name}' AS segment, CAST({name} AS VARCHAR) AS segment_value FROM clean_leads" for name in SEGMENTS)
TOP_DROP_REASONS_SQL = f"""
WITH clean_leads AS ({CLEANED_LEADS_SQL}), clean_reasons AS ({CLEANED_REASONS_SQL}),
given AS (SELECT lead_id, 'demo' AS stage, {DEMO} AS reason FROM clean_reasons UNION
          SELECT lead_id, 'consider', {CONSIDER} FROM clean_reasons UNION SELECT lead_id, 'convert', {CONVERT} FROM clean_reasons),
placed AS (SELECT g.*, 'all' AS segment, NULL AS segment_value FROM given g WHERE reason IS NOT NULL
           UNION ALL SELECT g.*, m.segment, m.segment_value FROM given g JOIN ({_SEGMENT_ROWS_SQL}) m USING (lead_id) WHERE reason IS NOT NULL),
totals AS (SELECT stage, segment, segment_value, count(DISTINCT lead_id) AS n_any FROM placed GROUP BY ALL),
counts AS (SELECT stage, segment, segment_value, reason, count(DISTINCT lead_id) AS n_leads FROM placed GROUP BY ALL)
SELECT c.stage, c.segment, c.segment_value,
       CAST(row_number() OVER (PARTITION BY c.stage, c.segment, c.segment_value ORDER BY n_leads DESC, reason) AS INTEGER) AS reason_rank,
       reason, n_leads, {ratio_pct_sql('n_leads', 'n_any')} AS share
FROM counts c JOIN totals t ON c.stage = t.stage AND c.segment = t.segment AND c.segment_value IS NOT DISTINCT FROM t.segment_value
QUALIFY reason_rank <= 3
"""
