"""Reports for sales managers: credit for calls, and leads to call again.

A lead's calls are first reduced to one row per day or per lead, so a lead
with very many calls never meets its assignments row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.dates import parse_date_text
from leadflow.functions.stages import REASON_DEMO_SCHEDULE, REASON_INTERESTED, REASON_TO_CONVERT, is_successful
from leadflow.operators.cleaning import valid_date_sql


def manager_call_credit(assignments: DataFrame, interactions: DataFrame) -> DataFrame:
    """Calls, successful calls, leads and conversions per junior manager who held the lead on the day.

    The holder comes from the latest assignment on or before the call; calls
    before any assignment are credited to null.  A conversion belongs to the
    holder of the lead's first conversion-stage call.
    """
    dated = interactions.where(F.col("call_id").isNotNull()).withColumn("day", parse_date_text(F.col("call_done_date"))).where(F.col("day").isNotNull())
    calls = dated.groupBy("lead_id", "day", "call_id").agg(
        F.bool_or(is_successful(F.col("call_status"))).alias("successful"),
        F.bool_or(F.coalesce(F.col("lead_stage") == "conversion", F.lit(False))).alias("conversion"))
    days = calls.groupBy("lead_id", "day").agg(
        F.count(F.lit(1)).alias("n_calls"), F.count_if("successful").alias("n_successful"), F.bool_or("conversion").alias("conversion"))

    held = assignments.select("lead_id", "jnr_sm_id", parse_date_text(F.col("assigned_date")).alias("since")).where("since IS NOT NULL AND lead_id IS NOT NULL")
    held = held.groupBy("lead_id", "since").agg(F.min("jnr_sm_id").alias("jnr_sm_id"))
    held = held.withColumn("until", F.lead("since").over(Window.partitionBy("lead_id").orderBy("since"))).withColumnRenamed("lead_id", "held_lead")
    on_day = (F.col("lead_id") == F.col("held_lead")) & (F.col("since") <= F.col("day")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    per_lead = days.join(held, on_day, "left").groupBy("jnr_sm_id", "lead_id").agg(
        F.sum("n_calls").alias("n_calls"), F.sum("n_successful").alias("n_successful"), F.min(F.when(F.col("conversion"), F.col("day"))).alias("converted"))
    first = F.min("converted").over(Window.partitionBy("lead_id"))
    return per_lead.withColumn("credited", F.col("lead_id").isNotNull() & (F.col("converted") == first)).groupBy("jnr_sm_id").agg(
        F.sum("n_calls").alias("n_calls"), F.sum("n_successful").alias("n_successful"), F.count("lead_id").alias("n_leads"), F.count_if("credited").alias("n_conversions"))


def followup_worklist(demos: DataFrame, assignments: DataFrame, interactions: DataFrame) -> DataFrame:
    """Unconverted called leads with each thing that was missed, their present junior manager and last call date."""
    stage, reason, successful = F.col("lead_stage"), F.col("call_reason"), is_successful(F.col("call_status"))
    facts = {
        "converted": stage == "conversion",
        "demo_planned": (stage == "lead") & (reason == REASON_DEMO_SCHEDULE) & successful,
        "aware": stage == "awareness",
        "aware_reached": (stage == "awareness") & successful,
        "considering": stage == "consideration",
        "considering_reached": (stage == "consideration") & successful,
        "interested": (stage == "consideration") & (reason == REASON_INTERESTED),
        "followed_up": reason == REASON_TO_CONVERT,
    }
    leads = interactions.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        *[F.bool_or(F.coalesce(test, F.lit(False))).alias(name) for name, test in facts.items()],
        F.max(parse_date_text(F.col("call_done_date"))).alias("last_call_date")).where("NOT converted")
    viewers = demos.select("lead_id").distinct().withColumn("viewed", F.lit(True))
    latest = F.min(F.struct(-F.unix_date("since"), F.col("jnr_sm_id").isNull(), "jnr_sm_id"))["jnr_sm_id"]
    managers = assignments.withColumn("since", parse_date_text(F.col("assigned_date"))).where("since IS NOT NULL").groupBy("lead_id").agg(latest.alias("jnr_sm_id"))
    gaps = {
        "demo_missed": F.col("demo_planned") & F.col("viewed").isNull(),
        "unreached_awareness": F.col("aware") & ~F.col("aware_reached"),
        "unreached_consideration": F.col("considering") & ~F.col("considering_reached"),
        "missed_followup": F.col("interested") & ~F.col("followed_up"),
    }
    missed = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in gaps.items()]))
    found = leads.join(viewers, "lead_id", "left").select("lead_id", F.explode(missed).alias("gap"), "last_call_date")
    return found.join(managers, "lead_id", "left").select("jnr_sm_id", "lead_id", "gap", "last_call_date")


# Reference SQL (DuckDB) over the raw tables.
MANAGER_CALL_CREDIT_SQL = f"""
WITH calls AS (SELECT DISTINCT call_id, lead_id, lead_stage, call_status, {valid_date_sql('call_done_date')} AS day
               FROM interactions WHERE call_id IS NOT NULL AND {valid_date_sql('call_done_date')} IS NOT NULL),
held AS (SELECT c.*, (SELECT a.jnr_sm_id FROM assignments a
                      WHERE a.lead_id = c.lead_id AND {valid_date_sql('a.assigned_date')} <= c.day
                      ORDER BY {valid_date_sql('a.assigned_date')} DESC, a.jnr_sm_id LIMIT 1) AS jnr_sm_id FROM calls c),
firsts AS (SELECT lead_id, min(day) AS day FROM calls WHERE lead_stage = 'conversion' GROUP BY lead_id)
SELECT h.jnr_sm_id, count(DISTINCT h.call_id) AS n_calls,
       count(DISTINCT h.call_id) FILTER (h.call_status = 'successful') AS n_successful, count(DISTINCT h.lead_id) AS n_leads,
       count(DISTINCT h.lead_id) FILTER (h.lead_stage = 'conversion' AND h.day = f.day) AS n_conversions
FROM held h LEFT JOIN firsts f ON h.lead_id = f.lead_id GROUP BY h.jnr_sm_id
"""
FOLLOWUP_WORKLIST_SQL = f"""
WITH open AS (SELECT DISTINCT lead_id FROM interactions WHERE lead_id IS NOT NULL
              AND lead_id NOT IN (SELECT lead_id FROM interactions WHERE lead_stage = 'conversion' AND lead_id IS NOT NULL)),
gaps AS (
  SELECT lead_id, 'demo_missed' AS gap FROM interactions
  WHERE lead_stage = 'lead' AND call_reason = 'demo_schedule' AND call_status = 'successful'
    AND lead_id NOT IN (SELECT lead_id FROM demos WHERE lead_id IS NOT NULL)
  UNION SELECT lead_id, 'unreached_' || lead_stage FROM interactions WHERE lead_stage IN ('awareness', 'consideration')
  GROUP BY lead_id, lead_stage HAVING count(*) FILTER (call_status = 'successful') = 0
  UNION SELECT lead_id, 'missed_followup' FROM interactions
  WHERE lead_stage = 'consideration' AND call_reason = 'interested_for_conversion'
    AND lead_id NOT IN (SELECT lead_id FROM interactions WHERE call_reason = 'followup_for_conversion' AND lead_id IS NOT NULL))
SELECT (SELECT a.jnr_sm_id FROM assignments a WHERE a.lead_id = g.lead_id AND {valid_date_sql('a.assigned_date')} IS NOT NULL
        ORDER BY {valid_date_sql('a.assigned_date')} DESC, a.jnr_sm_id LIMIT 1) AS jnr_sm_id, g.lead_id, g.gap,
       (SELECT max({valid_date_sql('i.call_done_date')}) FROM interactions i WHERE i.lead_id = g.lead_id) AS last_call_date
FROM gaps g JOIN open USING (lead_id)
"""
