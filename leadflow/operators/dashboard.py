"""The tables behind the dashboard: one resolved record per lead, and its totals for every slicer setting.

The call log is read once and reduced per (lead, call) before it is
reduced per lead, so a lead with very many calls is dealt over many tasks
and collapses before the shuffle by lead.  All per-lead parts are grouped by lead, so
joining them moves no row again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.metrics import pct, ratio_pct_sql
from leadflow.functions.spread import spread
from leadflow.functions.spelling import commonest, with_one_spelling
from leadflow.operators.cleaning import CLEANED_LEADS_SQL, CLEANED_REASONS_SQL, IMPUTE_OUTLIERS_SQL, impute_ages, impute_watch, merge_reason_spellings
from leadflow.operators.funnel import LEAD, exit_stage, is_conversion_stage, is_interested
from leadflow.schemas import REASON_COLUMNS

SEGMENTS = ["gender", "current_city", "current_education", "parent_occupation", "lead_gen_source"]
SLICERS = ["first_cycle", "current_education", "lead_gen_source", "gender"]
EXITS = {
    "dropped_at_demo": "Dropped at Demo Stage",
    "dropped_at_consideration": "Dropped at Consideration Stage",
    "dropped_at_conversion": "Dropped at Conversion Stage",
    "converted_leads": "Converted",
}


def lead_profiles(leads: DataFrame, demos: DataFrame, assignments: DataFrame) -> DataFrame:
    """What is known of each lead before any call: segments, age, first cycle and best view of a demo."""
    people = with_one_spelling(impute_ages(leads).where(F.col(LEAD).isNotNull()), SEGMENTS)
    people = spread(people, LEAD).groupBy(LEAD).agg(*map(commonest, ["age", *SEGMENTS]))
    cycles = assignments.groupBy(LEAD).agg(F.min("cycle").alias("first_cycle"))
    views = impute_watch(demos).groupBy(LEAD).agg(F.max("watched_percentage").alias("best_watched"), F.lit(True).alias("has_demo"))
    return people.join(cycles, LEAD, "left").join(views, LEAD, "left")


def lead_calls(interactions: DataFrame) -> DataFrame:
    """Number of calls, interest and conversion of each lead in the call log."""
    calls = spread(interactions.select(LEAD, "call_id", is_interested().alias("interest"), is_conversion_stage().alias("conversion")), LEAD, "call_id")
    calls = calls.groupBy(LEAD, "call_id").agg(F.bool_or("interest").alias("interest"), F.bool_or("conversion").alias("conversion"))
    return calls.groupBy(LEAD).agg(F.count("call_id").alias("n_calls"), F.bool_or("interest").alias("has_interest"), F.bool_or("conversion").alias("has_conversion"))


def lead_reasons(reasons: DataFrame) -> DataFrame:
    """The commonest drop-out reason of each lead, over all three reason columns."""
    given = merge_reason_spellings(reasons).select(LEAD, F.explode(F.array(*REASON_COLUMNS)).alias("drop_reason"))
    return given.groupBy(LEAD).agg(commonest("drop_reason"))


def lead_table(profiles: DataFrame, calls: DataFrame, reasons: DataFrame) -> DataFrame:
    """One row per lead of ``profiles``, with its calls, the stage it left the funnel at and why."""
    return profiles.join(calls, LEAD, "left").join(reasons, LEAD, "left").select(
        LEAD, "age", *SEGMENTS, "first_cycle", "best_watched", F.coalesce("n_calls", F.lit(0)).alias("n_calls"),
        exit_stage().alias("exit_stage"), "drop_reason",
    )


def dashboard_model(leads: DataFrame, demos: DataFrame, reasons: DataFrame, assignments: DataFrame, interactions: DataFrame) -> DataFrame:
    """The resolved record of every lead, from the raw tables."""
    return lead_table(lead_profiles(leads, demos, assignments), lead_calls(interactions), lead_reasons(reasons))


def dashboard_totals(model: DataFrame) -> DataFrame:
    """Where leads left the funnel, for every subset of the slicers and every combination of their values.

    ``sliced_by`` tells a slicer that is null from one that is not set.
    Leads are counted per full combination first, so the subsets add up
    few rows.
    """
    counts = model.groupBy(*SLICERS).agg(F.count("*").alias("n"), *[F.count_if(F.col("exit_stage") == stage).alias(name) for name, stage in EXITS.items()])
    set_slicers = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in SLICERS])
    totals = counts.cube(*SLICERS).agg(set_slicers.alias("sliced_by"), F.sum("n").alias("total_leads"), *[F.sum(name).alias(name) for name in EXITS])
    return totals.select("sliced_by", *SLICERS, "total_leads", *EXITS, pct(F.col("converted_leads"), F.col("total_leads")).alias("conversion_rate"))


# Reference SQL (DuckDB) over the raw tables.
def _folded_sql(c: str) -> str:
    return rf"lower(regexp_replace(nfc_normalize({c}), '^\s+|\s+$', '', 'g'))"


def _commonest_sql(source: str, column: str) -> str:
    """Per lead the commonest value of a column, ties to the smallest."""
    return (f"(SELECT lead_id, arg_min({column}, (-n, {column})) AS {column} FROM (SELECT lead_id, {column}, count(*) AS n FROM {source} "
            f"WHERE {column} IS NOT NULL GROUP BY ALL) GROUP BY lead_id)")


DASHBOARD_MODEL_SQL = f"""
WITH cleaned AS ({CLEANED_LEADS_SQL}),
""" + "".join(f"""
s_{c} AS (SELECT {c} AS spelling, first_value({c}) OVER (PARTITION BY {_folded_sql(c)} ORDER BY n DESC, {c}) AS shown
          FROM (SELECT {c}, count(*) AS n FROM leads WHERE {c} IS NOT NULL GROUP BY {c})),
p_{c} AS (SELECT lead_id, shown AS {c} FROM leads JOIN s_{c} ON {c} = spelling),
""" for c in SEGMENTS) + f"""
given AS (SELECT lead_id, unnest([{", ".join(REASON_COLUMNS)}]) AS drop_reason FROM ({CLEANED_REASONS_SQL})),
watched AS (SELECT lead_id, max(watched_percentage) AS best_watched FROM ({IMPUTE_OUTLIERS_SQL}) GROUP BY lead_id),
calls AS (SELECT lead_id, count(DISTINCT call_id) AS n_calls, bool_or(coalesce(call_reason = 'interested_for_conversion', false)) AS interested,
                 bool_or(coalesce(lead_stage = 'conversion', false)) AS converted FROM interactions GROUP BY lead_id)
SELECT l.lead_id, a.age, {", ".join(SEGMENTS)}, first_cycle, best_watched, coalesce(n_calls, 0) AS n_calls,
       CASE WHEN l.lead_id NOT IN (SELECT lead_id FROM demos) THEN 'Dropped at Demo Stage'
            WHEN NOT coalesce(interested, false) THEN 'Dropped at Consideration Stage'
            WHEN NOT converted THEN 'Dropped at Conversion Stage' ELSE 'Converted' END AS exit_stage,
       drop_reason
FROM (SELECT DISTINCT lead_id FROM leads WHERE lead_id IS NOT NULL) l
LEFT JOIN {_commonest_sql("cleaned", "age")} a ON a.lead_id = l.lead_id
""" + "".join(f"LEFT JOIN {_commonest_sql(f'p_{c}', c)} m_{c} ON m_{c}.lead_id = l.lead_id\n" for c in SEGMENTS) + f"""
LEFT JOIN (SELECT lead_id, min(cycle) AS first_cycle FROM assignments GROUP BY lead_id) f ON f.lead_id = l.lead_id
LEFT JOIN watched w ON w.lead_id = l.lead_id
LEFT JOIN calls c ON c.lead_id = l.lead_id
LEFT JOIN {_commonest_sql("given", "drop_reason")} r ON r.lead_id = l.lead_id
"""

DASHBOARD_TOTALS_SQL = f"""
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in SLICERS)}) AS sliced_by, {", ".join(SLICERS)},
       count(*) AS total_leads, {", ".join(f"count(*) FILTER (WHERE exit_stage = '{stage}') AS {name}" for name, stage in EXITS.items())},
       {ratio_pct_sql("count(*) FILTER (WHERE exit_stage = 'Converted')", "count(*)")} AS conversion_rate
FROM ({DASHBOARD_MODEL_SQL}) GROUP BY CUBE ({", ".join(SLICERS)})
"""
