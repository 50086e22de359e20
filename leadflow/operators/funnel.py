"""Funnel operators: stage counts, drop rates and conversion by segment.

Two funnels are kept apart on purpose.  The *count* funnel takes four
independent distinct counts (all leads, demo viewers, interested leads and
leads with a conversion-stage call); the *reach* funnel looks only at called
leads and flags each one.  Neither checks that a lead passed the earlier
stages, so a drop rate can be negative.

Scale notes: the call log is the only large table and one house lead may
hold a large share of it.  Every operator here first reduces the call log
to one row per lead with partial (map-side) aggregation, so the hot lead
becomes a single row before any join, and the per-lead facts of several
tables are combined by a union and one ``groupBy`` instead of a chain of
joins.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.metrics import pct, ratio_pct_sql
from leadflow.functions.stages import REASON_CONVERTED, REASON_INTERESTED

LEAD = "lead_id"


def any_per_lead(*parts: DataFrame) -> DataFrame:
    """OR boolean facts per lead over several frames of ``lead_id`` plus flags.

    A flag missing from a frame counts as false there, as does a null flag.
    Rows with a null ``lead_id`` are dropped: a null id never matches.
    """
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    flags = [c for c in union.columns if c != LEAD]
    return (
        union.where(F.col(LEAD).isNotNull())
        .groupBy(LEAD)
        .agg(*[F.bool_or(F.coalesce(F.col(c), F.lit(False))).alias(c) for c in flags])
    )


def call_flags(interactions: DataFrame, **predicates: Column) -> DataFrame:
    """The call log as ``lead_id`` plus one boolean column per predicate.

    Rows for which no predicate holds are left out where the log is read.
    """
    return interactions.where(reduce(or_, predicates.values())).select(
        LEAD, *[F.coalesce(p, F.lit(False)).alias(name) for name, p in predicates.items()]
    )


def demo_flag(demos: DataFrame, name: str = "has_demo") -> DataFrame:
    """Demo views as ``lead_id`` plus a true flag."""
    return demos.select(LEAD, F.lit(True).alias(name))


def flag(name: str) -> Column:
    """A boolean column that is false where a left join found no row."""
    return F.coalesce(F.col(name), F.lit(False))


def is_conversion_stage() -> Column:
    return F.col("lead_stage") == "conversion"


def is_interested() -> Column:
    return F.col("call_reason") == REASON_INTERESTED


def converted_leads(interactions: DataFrame) -> DataFrame:
    """Distinct non-null ids with a call at stage ``conversion``."""
    return (
        interactions.where(is_conversion_stage() & F.col(LEAD).isNotNull())
        .select(LEAD)
        .distinct()
    )


def education_group(education: Column) -> Column:
    """'Job Seekers', 'B.Tech' or 'Others' (null and spelling variants included)."""
    return (
        F.when(education == "Looking for Job", F.lit("Job Seekers"))
        .when(education == "B.Tech", F.lit("B.Tech"))
        .otherwise(F.lit("Others"))
    )


def lead_marks(df: DataFrame, name: str) -> DataFrame:
    """A table's lead ids as ``lead_id`` plus a true flag called ``name``."""
    return df.select(LEAD, F.lit(True).alias(name))


def funnel_counts(leads: DataFrame, demos: DataFrame, interactions: DataFrame) -> DataFrame:
    """Four independent distinct counts: leads, demo viewers, interested, converted.

    The three tables are reduced together: one union and one ``groupBy``
    per lead give every lead's memberships, then one aggregate counts them.
    """
    per_lead = any_per_lead(
        lead_marks(leads, "in_leads"),
        lead_marks(demos, "in_demos"),
        call_flags(interactions, interested=is_interested(), converted=is_conversion_stage()),
    )
    return per_lead.agg(
        F.count_if("in_leads").alias("total_leads"),
        F.count_if("in_demos").alias("awareness_leads"),
        F.count_if("interested").alias("consideration_leads"),
        F.count_if("converted").alias("conversion_leads"),
    )


def drop_rates(counts: DataFrame) -> DataFrame:
    """Drop rate between adjacent stages of :func:`funnel_counts`."""
    t, a, c, v = (F.col(n) for n in ("total_leads", "awareness_leads", "consideration_leads", "conversion_leads"))
    return counts.select(
        pct(t - a, t).alias("lead_to_awareness_drop_rate"),
        pct(a - c, a).alias("awareness_to_consideration_drop_rate"),
        pct(c - v, c).alias("consideration_to_conversion_drop_rate"),
    )


def funnel_summary(leads: DataFrame, demos: DataFrame, interactions: DataFrame) -> DataFrame:
    """Counts, adjacent drop rates and the overall conversion rate in one row."""
    counts = funnel_counts(leads, demos, interactions)
    t, a, c, v = (F.col(n) for n in ("total_leads", "awareness_leads", "consideration_leads", "conversion_leads"))
    return counts.select(
        "total_leads",
        "awareness_leads",
        "consideration_leads",
        "conversion_leads",
        pct(t - a, t).alias("lead_to_awareness_drop_rate"),
        pct(a - c, a).alias("awareness_to_consideration_drop_rate"),
        pct(c - v, c).alias("consideration_to_conversion_drop_rate"),
        pct(v, t).alias("conversion_rate"),
    )


def conversion_rate(leads: DataFrame, interactions: DataFrame) -> DataFrame:
    """Converted leads (any lead with a conversion-stage call) over distinct leads."""
    per_lead = any_per_lead(
        lead_marks(leads, "in_leads"), call_flags(interactions, converted=is_conversion_stage())
    )
    return per_lead.agg(
        pct(F.count_if("converted"), F.count_if("in_leads")).alias("conversion_rate")
    )


def funnel_reach(interactions: DataFrame, demos: DataFrame) -> DataFrame:
    """How many called leads reached each stage, judged per lead by flags."""
    per_lead = any_per_lead(
        call_flags(
            interactions,
            called=F.lit(True),
            at_lead=F.col("lead_stage") == "lead",
            at_consideration=is_interested(),
            at_conversion=F.col("call_reason") == REASON_CONVERTED,
        ),
        demo_flag(demos, "at_awareness"),
    )
    return per_lead.where("called").agg(
        F.count_if("at_lead").alias("total_leads_at_lead_stage"),
        F.count_if("at_awareness").alias("total_leads_at_awareness"),
        F.count_if("at_consideration").alias("total_leads_at_consideration"),
        F.count_if("at_conversion").alias("total_leads_at_conversion"),
    )


def conversions_per_cycle(assignments: DataFrame, interactions: DataFrame) -> DataFrame:
    """Distinct converted leads per assignment cycle; cycles without any have no row."""
    return (
        assignments.select("cycle", LEAD)
        .join(converted_leads(interactions), LEAD, "left_semi")
        .groupBy("cycle")
        .agg(F.count_distinct(LEAD).alias("total_leads"))
    )


def drop_rate_by(leads: DataFrame, interactions: DataFrame, segment: Column, name: str) -> DataFrame:
    """Leads, conversions, losses and drop rate per segment of the lead table.

    Leads never called count as dropped; calls of leads missing from the
    lead table are ignored.  A lead listed under two segments counts in both.
    """
    pairs = leads.select(LEAD, segment.alias(name)).where(F.col(LEAD).isNotNull()).distinct()
    flagged = pairs.join(
        converted_leads(interactions).withColumn("converted", F.lit(True)), LEAD, "left"
    )
    return (
        flagged.groupBy(name)
        .agg(
            F.count("*").alias("total_leads"),
            F.count_if(flag("converted")).alias("converted_leads"),
        )
        .withColumn("dropped_leads", F.col("total_leads") - F.col("converted_leads"))
        .withColumn("drop_rate", pct(F.col("dropped_leads"), F.col("total_leads")))
    )


def drop_rate_by_education(leads: DataFrame, interactions: DataFrame) -> DataFrame:
    return drop_rate_by(leads, interactions, education_group(F.col("current_education")), "education_group")


def drop_rate_by_source(leads: DataFrame, interactions: DataFrame) -> DataFrame:
    return drop_rate_by(leads, interactions, F.col("lead_gen_source"), "lead_gen_source")


def lead_stage_facts(demos: DataFrame, interactions: DataFrame) -> DataFrame:
    """Per lead: has a demo view, an interested call, a conversion-stage call."""
    return any_per_lead(
        demo_flag(demos),
        call_flags(interactions, has_interest=is_interested(), has_conversion=is_conversion_stage()),
    )


def exit_stage() -> Column:
    """The stage a lead left the funnel at, from the flags of :func:`lead_stage_facts`."""
    return (
        F.when(~flag("has_demo"), F.lit("Dropped at Demo Stage"))
        .when(~flag("has_interest"), F.lit("Dropped at Consideration Stage"))
        .when(~flag("has_conversion"), F.lit("Dropped at Conversion Stage"))
        .otherwise(F.lit("Converted"))
    )


def exit_stage_by(leads: DataFrame, demos: DataFrame, interactions: DataFrame, segment: str = "current_education") -> DataFrame:
    """The stage each lead left the funnel at, counted per segment.

    The first matching rule wins: no demo view, then no interested call,
    then no conversion-stage call; otherwise the lead converted.  A
    converted lead without a demo view therefore counts as dropped at the
    demo stage.
    """
    pairs = leads.select(LEAD, segment).where(F.col(LEAD).isNotNull()).distinct()
    facts = lead_stage_facts(demos, interactions)
    labelled = pairs.join(facts, LEAD, "left").withColumn("drop_stage", exit_stage())
    return labelled.groupBy(segment, "drop_stage").agg(F.count("*").alias("total_leads"))


def funnel_by_cycle(assignments: DataFrame, demos: DataFrame, interactions: DataFrame) -> DataFrame:
    """The four-stage funnel for the leads of each assignment cycle."""
    cycle_leads = assignments.where(F.col("cycle").isNotNull()).select("cycle", LEAD).distinct()
    facts = lead_stage_facts(demos, interactions)
    return (
        cycle_leads.join(facts, LEAD, "left")
        .groupBy("cycle")
        .agg(
            F.count("*").alias("leads"),
            F.count_if(flag("has_demo")).alias("awareness_leads"),
            F.count_if(flag("has_interest")).alias("consideration_leads"),
            F.count_if(flag("has_conversion")).alias("conversion_leads"),
        )
        .withColumn("conversion_rate", pct(F.col("conversion_leads"), F.col("leads")))
    )


def conversion_by_manager(assignments: DataFrame, interactions: DataFrame) -> DataFrame:
    """Assigned leads, conversions and conversion rate per (senior, junior) manager."""
    pairs = assignments.select("snr_sm_id", "jnr_sm_id", LEAD).distinct()
    return (
        pairs.join(converted_leads(interactions).withColumn("converted", F.lit(True)), LEAD, "left")
        .groupBy("snr_sm_id", "jnr_sm_id")
        .agg(
            F.count("*").alias("assigned_leads"),
            F.count_if(flag("converted")).alias("converted_leads"),
        )
        .withColumn("conversion_rate", pct(F.col("converted_leads"), F.col("assigned_leads")))
    )


def reassignment_outcome(assignments: DataFrame, interactions: DataFrame) -> DataFrame:
    """Leads, conversions and conversion rate by how a lead's assignment changed.

    Per assigned lead: ``single_cycle`` when it holds at most one distinct
    non-null cycle, otherwise ``reassigned_same_manager`` or
    ``reassigned_new_manager`` by whether more than one junior manager held
    it.  Converted means a call at stage ``conversion``.  Assignment rows
    and conversion-stage calls are reduced together by one union and one
    ``groupBy`` per lead; the cycle and manager sets of a lead are bounded
    by the number of cycles and managers, so no lead grows large.
    """
    assigned = assignments.select(
        LEAD, "cycle", "jnr_sm_id", F.lit(True).alias("_assigned"), F.lit(False).alias("_converted")
    )
    converted = interactions.where(F.col("lead_stage") == "conversion").select(
        LEAD,
        F.lit(None).cast("int").alias("cycle"),
        F.lit(None).cast("string").alias("jnr_sm_id"),
        F.lit(False).alias("_assigned"),
        F.lit(True).alias("_converted"),
    )
    per_lead = (
        assigned.unionByName(converted)
        .where(F.col(LEAD).isNotNull())
        .groupBy(LEAD)
        .agg(
            F.size(F.collect_set("cycle")).alias("_cycles"),
            F.size(F.collect_set("jnr_sm_id")).alias("_managers"),
            F.bool_or("_assigned").alias("_is_assigned"),
            F.bool_or("_converted").alias("_is_converted"),
        )
        .where("_is_assigned")
    )
    path = (
        F.when(F.col("_cycles") <= 1, F.lit("single_cycle"))
        .when(F.col("_managers") > 1, F.lit("reassigned_new_manager"))
        .otherwise(F.lit("reassigned_same_manager"))
    )
    return (
        per_lead.groupBy(path.alias("assignment_path"))
        .agg(F.count("*").alias("leads"), F.count_if("_is_converted").alias("converted_leads"))
        .withColumn("conversion_rate", pct(F.col("converted_leads"), F.col("leads")))
    )


def education_scorecard(leads: DataFrame, demos: DataFrame, reasons: DataFrame, interactions: DataFrame) -> DataFrame:
    """Per education group: leads, demo viewers, interested, converted, drop rate, top pre-demo reason."""
    groups = (
        leads.where(F.col(LEAD).isNotNull())
        .select(LEAD, education_group(F.col("current_education")).alias("education_group"))
        .distinct()
    )
    counts = (
        groups.join(lead_stage_facts(demos, interactions), LEAD, "left")
        .groupBy("education_group")
        .agg(
            F.count("*").alias("total_leads"),
            F.count_if(flag("has_demo")).alias("demo_leads"),
            F.count_if(flag("has_interest")).alias("interested_leads"),
            F.count_if(flag("has_conversion")).alias("converted_leads"),
        )
        .withColumn(
            "drop_rate",
            pct(F.col("total_leads") - F.col("converted_leads"), F.col("total_leads")),
        )
    )
    reason = "reasons_for_not_interested_in_demo"
    top = (
        reasons.where(F.col(reason).isNotNull())
        .select(LEAD, reason)
        .join(groups, LEAD)
        .groupBy("education_group", reason)
        .agg(F.count("*").alias("n"))
        .groupBy("education_group")
        .agg(F.min_by(reason, F.struct(-F.col("n"), F.col(reason))).alias("top_demo_reason"))
    )
    return counts.join(top, "education_group", "left")


# Reference SQL (DuckDB) over the raw tables, used to test the operators above.
_EDU_GROUP_SQL = (
    "CASE WHEN current_education = 'Looking for Job' THEN 'Job Seekers' "
    "WHEN current_education = 'B.Tech' THEN 'B.Tech' ELSE 'Others' END"
)

FUNNEL_COUNTS_SQL = """
SELECT (SELECT count(DISTINCT lead_id) FROM leads) AS total_leads,
       (SELECT count(DISTINCT lead_id) FROM demos) AS awareness_leads,
       (SELECT count(DISTINCT lead_id) FROM interactions
         WHERE call_reason = 'interested_for_conversion') AS consideration_leads,
       (SELECT count(DISTINCT lead_id) FROM interactions
         WHERE lead_stage = 'conversion') AS conversion_leads
"""

FUNNEL_DROP_RATES_SQL = f"""
WITH c AS ({FUNNEL_COUNTS_SQL})
SELECT {ratio_pct_sql('total_leads - awareness_leads', 'total_leads')} AS lead_to_awareness_drop_rate,
       {ratio_pct_sql('awareness_leads - consideration_leads', 'awareness_leads')} AS awareness_to_consideration_drop_rate,
       {ratio_pct_sql('consideration_leads - conversion_leads', 'consideration_leads')} AS consideration_to_conversion_drop_rate
FROM c
"""

FUNNEL_SUMMARY_SQL = f"""
WITH c AS ({FUNNEL_COUNTS_SQL})
SELECT total_leads, awareness_leads, consideration_leads, conversion_leads,
       {ratio_pct_sql('total_leads - awareness_leads', 'total_leads')} AS lead_to_awareness_drop_rate,
       {ratio_pct_sql('awareness_leads - consideration_leads', 'awareness_leads')} AS awareness_to_consideration_drop_rate,
       {ratio_pct_sql('consideration_leads - conversion_leads', 'consideration_leads')} AS consideration_to_conversion_drop_rate,
       {ratio_pct_sql('conversion_leads', 'total_leads')} AS conversion_rate
FROM c
"""

CONVERSION_RATE_SQL = f"""
WITH c AS (
  SELECT (SELECT count(DISTINCT lead_id) FROM interactions WHERE lead_stage = 'conversion') AS converted,
         (SELECT count(DISTINCT lead_id) FROM leads) AS total)
SELECT {ratio_pct_sql('converted', 'total')} AS conversion_rate FROM c
"""

FUNNEL_REACH_SQL = """
WITH f AS (
  SELECT i.lead_id,
         bool_or(coalesce(lead_stage = 'lead', false)) AS at_lead,
         bool_or(coalesce(call_reason = 'interested_for_conversion', false)) AS at_consideration,
         bool_or(coalesce(call_reason = 'successful_conversion', false)) AS at_conversion
  FROM interactions i WHERE i.lead_id IS NOT NULL GROUP BY i.lead_id)
SELECT CAST(count(*) FILTER (WHERE at_lead) AS BIGINT) AS total_leads_at_lead_stage,
       CAST(count(*) FILTER (WHERE lead_id IN (SELECT lead_id FROM demos)) AS BIGINT) AS total_leads_at_awareness,
       CAST(count(*) FILTER (WHERE at_consideration) AS BIGINT) AS total_leads_at_consideration,
       CAST(count(*) FILTER (WHERE at_conversion) AS BIGINT) AS total_leads_at_conversion
FROM f
"""

CONVERSIONS_PER_CYCLE_SQL = """
SELECT cycle, count(DISTINCT lead_id) AS total_leads
FROM assignments
WHERE lead_id IN (SELECT lead_id FROM interactions WHERE lead_stage = 'conversion')
GROUP BY cycle
"""


def _drop_rate_sql(segment_sql: str, name: str) -> str:
    return f"""
WITH p AS (SELECT DISTINCT lead_id, {segment_sql} AS {name} FROM leads WHERE lead_id IS NOT NULL),
     conv AS (SELECT DISTINCT lead_id FROM interactions WHERE lead_stage = 'conversion'),
     g AS (SELECT {name}, count(*) AS total_leads,
                  count(*) FILTER (WHERE lead_id IN (SELECT lead_id FROM conv)) AS converted_leads
           FROM p GROUP BY {name})
SELECT {name}, CAST(total_leads AS BIGINT) AS total_leads, CAST(converted_leads AS BIGINT) AS converted_leads,
       CAST(total_leads - converted_leads AS BIGINT) AS dropped_leads,
       {ratio_pct_sql('total_leads - converted_leads', 'total_leads')} AS drop_rate
FROM g
"""


DROP_RATE_BY_EDUCATION_SQL = _drop_rate_sql(_EDU_GROUP_SQL, "education_group")
DROP_RATE_BY_SOURCE_SQL = _drop_rate_sql("lead_gen_source", "lead_gen_source")

EXIT_STAGE_BY_EDUCATION_SQL = """
WITH p AS (SELECT DISTINCT lead_id, current_education FROM leads WHERE lead_id IS NOT NULL)
SELECT current_education,
       CASE WHEN NOT EXISTS (SELECT 1 FROM demos d WHERE d.lead_id = p.lead_id) THEN 'Dropped at Demo Stage'
            WHEN NOT EXISTS (SELECT 1 FROM interactions i WHERE i.lead_id = p.lead_id
                             AND i.call_reason = 'interested_for_conversion') THEN 'Dropped at Consideration Stage'
            WHEN NOT EXISTS (SELECT 1 FROM interactions i WHERE i.lead_id = p.lead_id
                             AND i.lead_stage = 'conversion') THEN 'Dropped at Conversion Stage'
            ELSE 'Converted' END AS drop_stage,
       count(DISTINCT lead_id) AS total_leads
FROM p GROUP BY 1, 2
"""

FUNNEL_BY_CYCLE_SQL = f"""
WITH c AS (SELECT DISTINCT cycle, lead_id FROM assignments WHERE cycle IS NOT NULL),
     g AS (
  SELECT cycle, count(*) AS leads,
         count(*) FILTER (WHERE lead_id IN (SELECT lead_id FROM demos)) AS awareness_leads,
         count(*) FILTER (WHERE lead_id IN (SELECT lead_id FROM interactions
                                            WHERE call_reason = 'interested_for_conversion')) AS consideration_leads,
         count(*) FILTER (WHERE lead_id IN (SELECT lead_id FROM interactions
                                            WHERE lead_stage = 'conversion')) AS conversion_leads
  FROM c GROUP BY cycle)
SELECT cycle, CAST(leads AS BIGINT) AS leads, CAST(awareness_leads AS BIGINT) AS awareness_leads,
       CAST(consideration_leads AS BIGINT) AS consideration_leads,
       CAST(conversion_leads AS BIGINT) AS conversion_leads,
       {ratio_pct_sql('conversion_leads', 'leads')} AS conversion_rate
FROM g
"""

CONVERSION_BY_MANAGER_SQL = f"""
WITH p AS (SELECT DISTINCT snr_sm_id, jnr_sm_id, lead_id FROM assignments),
     g AS (
  SELECT snr_sm_id, jnr_sm_id, count(*) AS assigned_leads,
         count(*) FILTER (WHERE lead_id IN (SELECT lead_id FROM interactions
                                            WHERE lead_stage = 'conversion')) AS converted_leads
  FROM p GROUP BY 1, 2)
SELECT snr_sm_id, jnr_sm_id, CAST(assigned_leads AS BIGINT) AS assigned_leads,
       CAST(converted_leads AS BIGINT) AS converted_leads,
       {ratio_pct_sql('converted_leads', 'assigned_leads')} AS conversion_rate
FROM g
"""

EDUCATION_SCORECARD_SQL = f"""
WITH p AS (SELECT DISTINCT lead_id, {_EDU_GROUP_SQL} AS education_group FROM leads WHERE lead_id IS NOT NULL),
     g AS (
  SELECT education_group, count(*) AS total_leads,
         count(*) FILTER (WHERE lead_id IN (SELECT lead_id FROM demos)) AS demo_leads,
         count(*) FILTER (WHERE lead_id IN (SELECT lead_id FROM interactions
                                            WHERE call_reason = 'interested_for_conversion')) AS interested_leads,
         count(*) FILTER (WHERE lead_id IN (SELECT lead_id FROM interactions
                                            WHERE lead_stage = 'conversion')) AS converted_leads
  FROM p GROUP BY 1),
     r AS (
  SELECT p.education_group, r.reasons_for_not_interested_in_demo AS reason, count(*) AS n
  FROM reasons r JOIN p ON r.lead_id = p.lead_id
  WHERE r.reasons_for_not_interested_in_demo IS NOT NULL GROUP BY 1, 2),
     t AS (SELECT education_group, arg_min(reason, (-n, reason)) AS top_demo_reason FROM r GROUP BY 1)
SELECT g.education_group, CAST(total_leads AS BIGINT) AS total_leads, CAST(demo_leads AS BIGINT) AS demo_leads,
       CAST(interested_leads AS BIGINT) AS interested_leads, CAST(converted_leads AS BIGINT) AS converted_leads,
       {ratio_pct_sql('total_leads - converted_leads', 'total_leads')} AS drop_rate,
       t.top_demo_reason
FROM g LEFT JOIN t ON g.education_group = t.education_group
"""

REASSIGNMENT_OUTCOME_SQL = f"""
WITH a AS (SELECT lead_id, count(DISTINCT cycle) AS n_cycles, count(DISTINCT jnr_sm_id) AS n_managers
           FROM assignments WHERE lead_id IS NOT NULL GROUP BY lead_id),
     c AS (SELECT DISTINCT lead_id FROM interactions WHERE lead_stage = 'conversion'),
     p AS (SELECT CASE WHEN n_cycles <= 1 THEN 'single_cycle'
                       WHEN n_managers > 1 THEN 'reassigned_new_manager'
                       ELSE 'reassigned_same_manager' END AS assignment_path,
                  c.lead_id IS NOT NULL AS converted
           FROM a LEFT JOIN c USING (lead_id)),
     g AS (SELECT assignment_path, count(*) AS leads, count(*) FILTER (WHERE converted) AS converted_leads
           FROM p GROUP BY assignment_path)
SELECT assignment_path, CAST(leads AS BIGINT) AS leads, CAST(converted_leads AS BIGINT) AS converted_leads,
       {ratio_pct_sql('converted_leads', 'leads')} AS conversion_rate
FROM g
"""
