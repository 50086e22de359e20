"""Share of leads converted within a number of days, fair to recently assigned leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.dates import parse_date_text
from leadflow.operators.cleaning import valid_date_sql


def conversion_curve(leads: DataFrame, assignments: DataFrame, interactions: DataFrame, segment: str) -> DataFrame:
    """Kaplan-Meier estimate of the converted share per ``segment`` and days since the first assignment.

    Leads that have not converted count as observed until the last call of
    the log.  A null segment is a group of its own.
    """
    called = parse_date_text(F.col("call_done_date"))
    starts = assignments.groupBy("lead_id").agg(F.min(parse_date_text(F.col("assigned_date"))).alias("start")).where("start IS NOT NULL")
    ends = interactions.where("lead_stage = 'conversion'").groupBy("lead_id").agg(F.min(called).alias("end"))
    close = interactions.agg(F.max(called)).scalar()
    units = leads.select(segment, "lead_id").distinct().join(starts, "lead_id").join(ends, "lead_id", "left")
    lasted = units.withColumn("days", F.date_diff(F.coalesce("end", close), "start")).where("days >= 0")
    # One row per segment and day: as few as the calendar has days.
    daily = lasted.groupBy(segment, "days").agg(F.count(F.lit(1)).alias("n"), F.count("end").alias("n_converted"))
    later = Window.partitionBy(segment).orderBy(F.desc("days"))
    earlier = Window.partitionBy(segment).orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = daily.withColumn("at_risk", F.sum("n").over(later)).where("n_converted > 0")
    left = F.product(1 - F.col("n_converted") / F.col("at_risk")).over(earlier)
    return at_risk.select(segment, "days", "at_risk", "n_converted", (1 - left).alias("converted_share"))


# Reference SQL (DuckDB) over the raw tables.
CONVERSION_CURVE_BY_SOURCE_SQL = f"""
WITH starts AS (SELECT lead_id, min({valid_date_sql('assigned_date')}) AS s FROM assignments GROUP BY lead_id),
ends AS (SELECT lead_id, min({valid_date_sql('call_done_date')}) AS e FROM interactions WHERE lead_stage = 'conversion' GROUP BY lead_id),
units AS (SELECT DISTINCT l.lead_gen_source, l.lead_id, e,
                 coalesce(e, (SELECT max({valid_date_sql('call_done_date')}) FROM interactions)) - s AS days
          FROM leads l JOIN starts USING (lead_id) LEFT JOIN ends USING (lead_id) WHERE s IS NOT NULL),
steps AS (SELECT u.lead_gen_source, u.days, count(DISTINCT u.lead_id) FILTER (u.e IS NOT NULL) AS n_converted,
                 (SELECT count(*) FROM units r WHERE r.lead_gen_source IS NOT DISTINCT FROM u.lead_gen_source AND r.days >= u.days) AS at_risk
          FROM units u WHERE u.days >= 0 GROUP BY u.lead_gen_source, u.days)
SELECT lead_gen_source, CAST(days AS INTEGER) AS days, at_risk, n_converted,
       1 - product(1 - n_converted / at_risk) OVER (PARTITION BY lead_gen_source ORDER BY days) AS converted_share
FROM steps WHERE n_converted > 0
"""
