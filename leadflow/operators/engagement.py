"""Sales engagement: which leads the sales team reached at each stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.dates import parse_date_text
from leadflow.functions.metrics import pct, ratio_pct_sql
from leadflow.functions.stages import is_successful


def contacted(interactions: DataFrame, stage: str, reason: str, name: str) -> DataFrame:
    """Distinct leads with one successful call at ``stage`` for ``reason``.

    Stage, reason and status must match on the same row, byte for byte.
    """
    return (
        interactions.where(
            (F.col("lead_stage") == stage)
            & (F.col("call_reason") == reason)
            & (F.col("call_status") == "successful")
        )
        .agg(F.count_distinct("lead_id").alias(name))
    )


def unreached(interactions: DataFrame, stage: str) -> DataFrame:
    """Leads called at ``stage`` whose calls there never succeeded.

    Leads with no call at that stage are not listed; a null status is a
    failure.  The per-lead reduction is a partial aggregation, so a lead
    with very many calls costs no more than one row after the map side.
    """
    return (
        interactions.where((F.col("lead_stage") == stage) & F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(F.bool_or(is_successful(F.col("call_status"))).alias("reached"))
        .where(~F.col("reached"))
        .select("lead_id")
    )


def _contacted_sql(stage: str, reason: str, name: str) -> str:
    return (
        f"SELECT count(DISTINCT lead_id) AS {name} FROM interactions "
        f"WHERE lead_stage = '{stage}' AND call_reason = '{reason}' AND call_status = 'successful'"
    )


def _unreached_sql(stage: str) -> str:
    return f"""
SELECT lead_id FROM interactions WHERE lead_stage = '{stage}' AND lead_id IS NOT NULL
GROUP BY lead_id HAVING NOT bool_or(coalesce(call_status = 'successful', false))
"""


# Reference SQL (DuckDB) over the raw call log.
CONTACTED_INTRODUCTION_SQL = _contacted_sql("lead", "lead_introduction", "total_leads_for_introduction")
CONTACTED_DEMO_SCHEDULE_SQL = _contacted_sql("lead", "demo_schedule", "total_demo_scheduled_leads")
CONTACTED_POST_DEMO_SQL = _contacted_sql(
    "awareness", "post_demo_followup", "total_contacted_leads_for_post_demo_follow_up"
)
CONTACTED_TO_CONSIDER_SQL = _contacted_sql(
    "awareness", "followup_for_consideration", "total_contacted_leads_for_followup_to_consider"
)
CONTACTED_INTERESTED_SQL = _contacted_sql(
    "consideration", "interested_for_conversion", "total_leads_interested_to_consider"
)
CONTACTED_TO_CONVERT_SQL = _contacted_sql(
    "consideration", "followup_for_conversion", "total_leads_followed_up_for_conversion"
)
UNREACHED_AWARENESS_SQL = _unreached_sql("awareness")
UNREACHED_CONSIDERATION_SQL = _unreached_sql("consideration")
DEMO_ATTENDANCE_SQL = "SELECT count(DISTINCT lead_id) AS total_leads_that_watched_demo FROM demos"


def demo_attendance(demos: DataFrame) -> DataFrame:
    """Distinct leads who watched a demo, however little."""
    return demos.agg(F.count_distinct("lead_id").alias("total_leads_that_watched_demo"))


def followup_coverage_by_manager(assignments: DataFrame, interactions: DataFrame, within_days: int = 7) -> DataFrame:
    """Per junior manager: interested leads and the share followed up in time.

    A lead is interested from its first valid call date at stage
    ``consideration`` with reason ``interested_for_conversion``; it is
    followed up in time when a call with reason ``followup_for_conversion``
    has a valid date 0 to ``within_days`` days later.  Each lead is reduced
    to its first interest date and the set of its follow-up dates (at most
    one entry per calendar day), so a lead with very many calls stays one
    small row.  A lead counts for every junior manager it was assigned to.
    """
    day = parse_date_text(F.col("call_done_date"))
    interested = (F.col("lead_stage") == "consideration") & (F.col("call_reason") == "interested_for_conversion")
    followup = F.col("call_reason") == "followup_for_conversion"
    per_lead = (
        interactions.where(F.col("lead_id").isNotNull() & (interested | followup))
        .groupBy("lead_id")
        .agg(
            F.min(F.when(interested, day)).alias("interested_date"),
            F.collect_set(F.when(followup, day)).alias("followup_dates"),
        )
        .where(F.col("interested_date").isNotNull())
    )
    in_time = F.exists(
        "followup_dates",
        lambda d: (F.datediff(d, F.col("interested_date")) >= 0)
        & (F.datediff(d, F.col("interested_date")) <= within_days),
    )
    managers = assignments.select("jnr_sm_id", "lead_id").distinct()
    return (
        managers.join(per_lead.select("lead_id", in_time.alias("in_time")), "lead_id")
        .groupBy("jnr_sm_id")
        .agg(F.count("*").alias("interested_leads"), F.count_if("in_time").alias("followed_up_in_time"))
        .withColumn("coverage_pct", pct(F.col("followed_up_in_time"), F.col("interested_leads")))
    )


# Bands of a lead's best demo watch (lowest and highest watched percentage, label), in order.
WATCH_BANDS = [(0, 24, "0-24"), (25, 49, "25-49"), (50, 74, "50-74"), (75, 99, "75-99"), (100, 100, "100")]


def watch_band(watched: Column) -> Column:
    """The band label of a watched percentage; ``unknown`` for null."""
    expr = F.lit("unknown")
    for lo, hi, label in reversed(WATCH_BANDS):
        expr = F.when(watched.between(lo, hi), F.lit(label)).otherwise(expr)
    return expr


def conversion_by_watch_band(demos: DataFrame, interactions: DataFrame) -> DataFrame:
    """Demo viewers, conversions and conversion rate per band of a lead's best watch.

    A viewer is a lead with a demo row; its best watch is the highest of its
    watched percentages from 0 to 100 (typos above 100 and nulls are left
    out, and a viewer with none falls in ``unknown``).  A viewer converted
    when the call log has a conversion-stage call for it.  Demo rows and the
    conversion-stage calls are reduced together by one union and one
    ``groupBy`` per lead, so a lead with very many calls is one partial row
    per task and no join is needed.
    """
    valid = F.col("watched_percentage").between(0, 100)
    views = demos.select(
        "lead_id",
        F.when(valid, F.col("watched_percentage")).alias("_watch"),
        F.lit(True).alias("_viewer"),
        F.lit(False).alias("_converted"),
    )
    conversions = interactions.where(F.col("lead_stage") == "conversion").select(
        "lead_id",
        F.lit(None).cast("int").alias("_watch"),
        F.lit(False).alias("_viewer"),
        F.lit(True).alias("_converted"),
    )
    per_lead = (
        views.unionByName(conversions)
        .where(F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(
            F.max("_watch").alias("best_watch"),
            F.bool_or("_viewer").alias("viewer"),
            F.bool_or("_converted").alias("converted"),
        )
        .where("viewer")
    )
    return (
        per_lead.groupBy(watch_band(F.col("best_watch")).alias("watch_band"))
        .agg(F.count("*").alias("viewers"), F.count_if("converted").alias("converted_leads"))
        .withColumn("conversion_rate", pct(F.col("converted_leads"), F.col("viewers")))
    )


_WATCH_BAND_SQL = "CASE " + " ".join(
    f"WHEN best_watch BETWEEN {lo} AND {hi} THEN '{label}'" for lo, hi, label in WATCH_BANDS
) + " ELSE 'unknown' END"

CONVERSION_BY_WATCH_BAND_SQL = f"""
WITH v AS (SELECT lead_id, max(CASE WHEN watched_percentage BETWEEN 0 AND 100 THEN watched_percentage END)
                  AS best_watch
           FROM demos WHERE lead_id IS NOT NULL GROUP BY lead_id),
     c AS (SELECT DISTINCT lead_id FROM interactions WHERE lead_stage = 'conversion'),
     b AS (SELECT {_WATCH_BAND_SQL} AS watch_band, c.lead_id IS NOT NULL AS converted
           FROM v LEFT JOIN c USING (lead_id)),
     g AS (SELECT watch_band, count(*) AS viewers, count(*) FILTER (WHERE converted) AS converted_leads
           FROM b GROUP BY watch_band)
SELECT watch_band, viewers, converted_leads, {ratio_pct_sql('converted_leads', 'viewers')} AS conversion_rate
FROM g
"""

MANAGER_FOLLOWUP_COVERAGE_SQL = """
WITH c AS (
  SELECT lead_id, lead_stage, call_reason,
         CASE WHEN regexp_full_match(call_done_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(call_done_date, '%m/%d/%Y') AS DATE) END AS d
  FROM interactions WHERE lead_id IS NOT NULL),
     i AS (SELECT lead_id, min(d) AS interested_date FROM c
           WHERE lead_stage = 'consideration' AND call_reason = 'interested_for_conversion' AND d IS NOT NULL
           GROUP BY lead_id),
     f AS (SELECT i.lead_id, bool_or(c.d IS NOT NULL AND c.d - i.interested_date BETWEEN 0 AND 7) AS in_time
           FROM i LEFT JOIN c ON c.lead_id = i.lead_id AND c.call_reason = 'followup_for_conversion'
           GROUP BY i.lead_id),
     m AS (SELECT DISTINCT jnr_sm_id, lead_id FROM assignments),
     g AS (SELECT jnr_sm_id, count(*) AS interested_leads, count(*) FILTER (WHERE in_time) AS followed_up_in_time
           FROM m JOIN f USING (lead_id) GROUP BY jnr_sm_id)
SELECT jnr_sm_id, CAST(interested_leads AS BIGINT) AS interested_leads,
       CAST(followed_up_in_time AS BIGINT) AS followed_up_in_time,
       CASE WHEN interested_leads = 0 THEN NULL ELSE CAST(sign(followed_up_in_time) *
         ((abs(followed_up_in_time) * 20000 + interested_leads) // (2 * interested_leads)) AS DOUBLE) / 100 END
         AS coverage_pct
FROM g
"""
