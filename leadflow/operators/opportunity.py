"""Opportunity sizing: how many lost leads could still be won back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.metrics import pct
from leadflow.functions.stages import REASON_INTERESTED, REASON_TO_CONVERT
from leadflow.functions.text import canonical_reason
from leadflow.operators.cleaning import canonical_reason_sql
from leadflow.operators.funnel import any_per_lead, call_flags, lead_marks
from leadflow.operators.reasons import CONSIDER, CONVERT, DEMO


def dropped_before_demo(leads: DataFrame, demos: DataFrame) -> DataFrame:
    """Distinct leads with no demo view (an anti join, which can shuffle)."""
    return (
        leads.select("lead_id")
        .join(demos.select("lead_id"), "lead_id", "left_anti")
        .agg(F.count_distinct("lead_id").alias("dropped_before_demo"))
    )


def missed_followup_leads(interactions: DataFrame) -> DataFrame:
    """Interested leads (at stage consideration) never followed up towards conversion.

    One ``groupBy`` per lead decides both conditions, so the call log is
    scanned once and rows with a null ``lead_id`` exclude nobody.
    """
    interested = (F.col("lead_stage") == "consideration") & (F.col("call_reason") == REASON_INTERESTED)
    followed = F.col("call_reason") == REASON_TO_CONVERT
    return (
        interactions.where(F.col("lead_id").isNotNull() & (interested | followed))
        .groupBy("lead_id")
        .agg(
            F.bool_or(F.coalesce(interested, F.lit(False))).alias("interested"),
            F.bool_or(F.coalesce(followed, F.lit(False))).alias("followed"),
        )
        .where(F.col("interested") & ~F.col("followed"))
        .select("lead_id")
    )


def missed_followups(interactions: DataFrame) -> DataFrame:
    return missed_followup_leads(interactions).agg(F.count("*").alias("missed_followups"))


def _affordability_flags(reasons: DataFrame) -> DataFrame:
    """Reason rows as ``lead_id`` plus: cites affordability exactly, after merging
    spellings, and after merging spellings as the reason for skipping the demo."""
    raw = F.lit(False)
    merged = F.lit(False)
    for c in (DEMO, CONSIDER, CONVERT):
        raw = raw | F.coalesce(F.col(c) == "Can't afford", F.lit(False))
        merged = merged | F.coalesce(canonical_reason(F.col(c)) == "Can't afford", F.lit(False))
    before_demo = F.coalesce(canonical_reason(F.col(DEMO)) == "Can't afford", F.lit(False))
    return reasons.select(
        "lead_id", raw.alias("afford_raw"), merged.alias("afford_merged"), before_demo.alias("afford_demo")
    )


def _followup_flags(interactions: DataFrame) -> DataFrame:
    interested = (F.col("lead_stage") == "consideration") & (F.col("call_reason") == REASON_INTERESTED)
    return call_flags(
        interactions,
        interested=interested,
        followed=F.col("call_reason") == REASON_TO_CONVERT,
        converted=F.col("lead_stage") == "conversion",
    )


def recovery_sizing(leads: DataFrame, demos: DataFrame, reasons: DataFrame, interactions: DataFrame) -> DataFrame:
    """The recoverable groups side by side in one row.

    All four tables are reduced together by one union and one ``groupBy``
    per lead; a final aggregate counts each group.
    """
    per_lead = any_per_lead(
        lead_marks(leads, "in_leads"),
        lead_marks(demos, "in_demos"),
        _affordability_flags(reasons),
        _followup_flags(interactions),
    )
    return per_lead.agg(
        F.count_if(F.col("in_leads") & ~F.col("in_demos")).alias("dropped_before_demo"),
        F.count_if("afford_raw").alias("affordability_raw"),
        F.count_if("afford_merged").alias("affordability_merged"),
        F.count_if(F.col("interested") & ~F.col("followed")).alias("missed_followups"),
    )


def recovery_projection(
    leads: DataFrame,
    reasons: DataFrame,
    interactions: DataFrame,
    recovery_rate: float = 0.30,
) -> DataFrame:
    """Conversions won back if ``recovery_rate`` of each recoverable group converts.

    Levers: unconverted leads who cited affordability at any stage (a
    pricing change), unconverted interested leads never followed up (a
    follow-up change), and ``combined``, which counts a lead in both once.
    ``pricing_before_demo`` narrows the pricing lever to leads who gave
    affordability as the reason for skipping the demo, the group a pricing
    change before the demo targets: with 48 such leads and 64 conversions,
    a 30% recovery wins back 14 leads, a 21.88% uplift.  The uplift is the
    projected extra conversions as a percentage of today's conversions.
    Only leads of the lead table count.
    """
    per_lead = any_per_lead(
        lead_marks(leads, "in_leads"), _affordability_flags(reasons), _followup_flags(interactions)
    ).where("in_leads")
    open_lead = ~F.col("converted")
    pricing = open_lead & F.col("afford_merged")
    followup = open_lead & F.col("interested") & ~F.col("followed")
    totals = per_lead.agg(
        F.count_if("converted").alias("current_conversions"),
        F.count_if(pricing).alias("pricing"),
        F.count_if(followup).alias("followup"),
        F.count_if(pricing | followup).alias("combined"),
        F.count_if(open_lead & F.col("afford_demo")).alias("pricing_before_demo"),
    )
    levers = totals.select(
        "current_conversions",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("lever"), F.col(n).alias("recoverable_leads"))
                      for n in ("pricing", "followup", "combined", "pricing_before_demo")])
        ).alias("l"),
    ).select("l.lever", "l.recoverable_leads", "current_conversions")
    projected = F.round(F.col("recoverable_leads") * F.lit(recovery_rate)).cast("long")
    return (
        levers.withColumn("recovery_rate", F.lit(recovery_rate))
        .withColumn("projected_conversions", projected)
        .withColumn("uplift_pct", pct(F.col("projected_conversions"), F.col("current_conversions")))
        .withColumn(
            "projected_conversion_total", F.col("current_conversions") + F.col("projected_conversions")
        )
    )


def followup_uplift(leads: DataFrame, assignments: DataFrame, interactions: DataFrame) -> DataFrame:
    """Conversions to expect from following up the missed interested leads, per education.

    Missed leads are compared with followed ones of the same education and
    first cycle: had they been followed, the same share would convert.
    Those without any such lead are left out of the comparison.
    """
    calls = any_per_lead(_followup_flags(interactions)).where("interested")
    cycles = assignments.groupBy("lead_id").agg(F.min("cycle").alias("first_cycle"))
    people = leads.select("lead_id", "current_education").distinct().join(calls, "lead_id").join(cycles, "lead_id", "left")
    alike = people.groupBy("current_education", "first_cycle").agg(
        F.count_if("followed").alias("followed"), F.count_if(F.col("followed") & F.col("converted")).alias("followed_converted"),
        F.count_if(~F.col("followed")).alias("missed"), F.count_if(~F.col("followed") & F.col("converted")).alias("missed_converted"))
    comparable = lambda count: F.sum(F.when(F.col("followed") > 0, count).otherwise(0))
    return alike.groupBy("current_education").agg(
        F.sum("followed").alias("followed_leads"), F.sum("missed").alias("missed_leads"),
        comparable(F.col("missed")).alias("comparable_leads"), comparable(F.col("missed_converted")).alias("actual_conversions"),
        comparable(F.try_divide(F.col("missed") * F.col("followed_converted"), F.col("followed"))).alias("expected_conversions"))


# Reference SQL (DuckDB) over the raw tables.
DROPPED_BEFORE_DEMO_SQL = """
SELECT count(DISTINCT lead_id) AS dropped_before_demo FROM leads l
WHERE NOT EXISTS (SELECT 1 FROM demos d WHERE d.lead_id = l.lead_id)
"""
MISSED_FOLLOWUPS_SQL = """
SELECT count(DISTINCT lead_id) AS missed_followups FROM interactions i
WHERE lead_stage = 'consideration' AND call_reason = 'interested_for_conversion' AND lead_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM interactions f
                  WHERE f.lead_id = i.lead_id AND f.call_reason = 'followup_for_conversion')
"""
_MERGED = {c: canonical_reason_sql(c) for c in (DEMO, CONSIDER, CONVERT)}
RECOVERY_SIZING_SQL = f"""
SELECT ({DROPPED_BEFORE_DEMO_SQL}) AS dropped_before_demo,
       (SELECT count(DISTINCT lead_id) FROM reasons
         WHERE {DEMO} = 'Can''t afford' OR {CONSIDER} = 'Can''t afford' OR {CONVERT} = 'Can''t afford')
         AS affordability_raw,
       (SELECT count(DISTINCT lead_id) FROM reasons
         WHERE {_MERGED[DEMO]} = 'Can''t afford' OR {_MERGED[CONSIDER]} = 'Can''t afford'
            OR {_MERGED[CONVERT]} = 'Can''t afford') AS affordability_merged,
       ({MISSED_FOLLOWUPS_SQL}) AS missed_followups
"""

FOLLOWUP_UPLIFT_SQL = """
WITH calls AS (SELECT lead_id, bool_or(coalesce(call_reason = 'followup_for_conversion', false)) AS followed, bool_or(coalesce(lead_stage = 'conversion', false)) AS converted
               FROM interactions GROUP BY lead_id
               HAVING bool_or(coalesce(lead_stage = 'consideration' AND call_reason = 'interested_for_conversion', false))),
     people AS (SELECT DISTINCT l.lead_id, current_education, (SELECT min(cycle) FROM assignments a WHERE a.lead_id = l.lead_id) AS first_cycle, followed, converted
                FROM leads l JOIN calls USING (lead_id)),
     shares AS (SELECT current_education AS e, first_cycle AS c, avg(CAST(converted AS INTEGER)) AS share FROM people WHERE followed GROUP BY ALL)
SELECT current_education, count(*) FILTER (WHERE followed) AS followed_leads, count(*) FILTER (WHERE NOT followed) AS missed_leads,
       count(*) FILTER (WHERE NOT followed AND share IS NOT NULL) AS comparable_leads,
       count(*) FILTER (WHERE NOT followed AND share IS NOT NULL AND converted) AS actual_conversions,
       coalesce(sum(share) FILTER (WHERE NOT followed), 0) AS expected_conversions
FROM people LEFT JOIN shares ON current_education IS NOT DISTINCT FROM e AND first_cycle IS NOT DISTINCT FROM c GROUP BY current_education
"""
