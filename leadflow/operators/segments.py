"""Segments of leads that drop out unusually often, over all combinations of attributes."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.metrics import pct, ratio_pct_sql
from leadflow.operators.cleaning import CLEANED_LEADS_SQL, impute_ages
from leadflow.operators.funnel import LEAD, converted_leads, flag

ATTRIBUTES = ["first_cycle", "age", "gender", "current_city", "current_education", "parent_occupation", "lead_gen_source"]
LEAST_PERCENT = 1


def loss_segments(leads: DataFrame, assignments: DataFrame, interactions: DataFrame) -> DataFrame:
    """Combinations of attribute values with at least 1% of the leads and a drop rate far above the overall one.

    Far above: by more than two standard deviations of what chance would
    give a segment of that size.  A lead belongs to a segment if one of its
    rows has all of the values; attributes that are not set are null.

    No frequent combination holds a rare value, so values with under 1% of
    the leads are struck out first.  That leaves few distinct leads: equal
    ones are counted together before any combination is formed.
    """
    cycles = assignments.groupBy(LEAD).agg(F.min("cycle").alias("first_cycle"))
    people = impute_ages(leads).where(F.col(LEAD).isNotNull()).join(cycles, LEAD, "left").select(LEAD, *ATTRIBUTES).distinct()
    dropped = converted_leads(interactions).withColumn("converted", F.lit(True))
    total, lost = people.select(LEAD).distinct().join(dropped, LEAD, "left").agg(F.count("*"), F.count_if(~flag("converted"))).first()
    least = max(1, -(-total * LEAST_PERCENT // 100))

    # At most a hundred values of an attribute, and of each row of a lead, can be frequent.
    values = people.select(LEAD, *[F.col(a).cast("string").alias(a) for a in ATTRIBUTES]).unpivot([LEAD], ATTRIBUTES, "attribute", "value")
    frequent: dict[str, list[str]] = {a: [] for a in ATTRIBUTES}
    for r in values.where(F.col("value").isNotNull()).distinct().groupBy("attribute", "value").count().where(F.col("count") >= least).collect():
        frequent[r.attribute].append(r.value)
    kept = people.select(LEAD, *[F.when(F.col(a).cast("string").isin(frequent[a]), F.col(a)).alias(a) for a in ATTRIBUTES]).distinct()
    # Equal leads count together; one with several rows stays by itself, since two of its rows can be in one segment.
    rows = kept.join(kept.groupBy(LEAD).agg((F.count("*") > 1).alias("several")), LEAD).join(dropped, LEAD, "left")
    alike = rows.groupBy(*ATTRIBUTES, F.when(F.col("several"), F.col(LEAD)).alias("single")).agg(F.count("*").alias("n"), F.count_if(~flag("converted")).alias("lost"))

    choices = [[*chosen, "single"] for size in range(1, len(ATTRIBUTES) + 1) for chosen in combinations(ATTRIBUTES, size)]
    is_value = lambda a: (F.grouping(a) == 1) | F.col(a).isNotNull()
    parts = alike.groupingSets(choices, *ATTRIBUTES, "single").agg(F.sum("n").alias("n"), F.sum("lost").alias("lost"), reduce(and_, map(is_value, ATTRIBUTES)).alias("has_values"))
    once = lambda count: F.sum(F.when(F.col("single").isNull(), F.col(count)).otherwise(F.signum(count)).cast("long"))
    found = parts.where("has_values").groupBy(*ATTRIBUTES).agg(once("n").alias("n_leads"), once("lost").alias("dropped_leads"))
    share = lost / total if total else 0.0
    expected = F.col("n_leads") * share
    unusual = (F.col("n_leads") >= least) & (F.col("dropped_leads") - expected > 2 * F.sqrt(expected * (1 - share)))
    return found.where(unusual).select(*ATTRIBUTES, "n_leads", "dropped_leads", pct(F.col("dropped_leads"), F.col("n_leads")).alias("drop_rate"))


# Reference SQL (DuckDB): every combination of every lead, without striking out rare values.
LOSS_SEGMENTS_SQL = f"""
WITH conv AS (SELECT DISTINCT lead_id FROM interactions WHERE lead_stage = 'conversion' AND lead_id IS NOT NULL),
     cycles AS (SELECT lead_id, min(cycle) AS first_cycle FROM assignments GROUP BY lead_id),
     people AS (SELECT l.*, first_cycle, l.lead_id NOT IN (SELECT lead_id FROM conv) AS lost FROM ({CLEANED_LEADS_SQL}) l LEFT JOIN cycles USING (lead_id) WHERE l.lead_id IS NOT NULL),
     overall AS (SELECT count(DISTINCT lead_id) AS total, count(DISTINCT lead_id) FILTER (WHERE lost) / count(DISTINCT lead_id) AS p FROM people),
     segments AS (SELECT {", ".join(ATTRIBUTES)}, count(DISTINCT lead_id) AS n_leads, count(DISTINCT lead_id) FILTER (WHERE lost) AS dropped_leads
                  FROM people GROUP BY CUBE ({", ".join(ATTRIBUTES)})
                  HAVING {" AND ".join(f"(grouping({a}) = 1 OR {a} IS NOT NULL)" for a in ATTRIBUTES)} AND NOT ({" AND ".join(f"grouping({a}) = 1" for a in ATTRIBUTES)}))
SELECT {", ".join(ATTRIBUTES)}, n_leads, dropped_leads, {ratio_pct_sql("dropped_leads", "n_leads")} AS drop_rate
FROM segments, overall WHERE n_leads * 100 >= total AND dropped_leads - n_leads * p > 2 * sqrt(n_leads * p * (1 - p))
"""
