"""Contact attempts: repeated calls to a lead at one stage, counted as one burst while no pause exceeds 48 hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.stages import SUCCESSFUL, is_successful

PAUSE = 48 * 3600 * 1_000_000  # in microseconds


def call_bursts(interactions: DataFrame) -> DataFrame:
    """One row per burst: lead, stage, first and last call, distinct calls, and whether any got through.

    Calls that fall in the same 48 hours of the calendar can't be parted
    by a longer pause, so they are added up before the shuffle.  Only these
    sums, at most one for every two days, are put in order per lead, and a
    burst that goes on for months costs no more than that.
    """
    at = F.unix_micros("logged_at")
    calls = interactions.groupBy("lead_id", "lead_stage", F.floor(at / PAUSE).alias("span"), "call_id")
    calls = calls.agg(F.min(at).alias("first"), F.max(at).alias("last"), F.bool_or(is_successful(F.col("call_status"))).alias("reached"))
    spans = calls.groupBy("lead_id", "lead_stage", "span").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.count("*").alias("n_calls"), F.bool_or("reached").alias("reached"))
    order = Window.partitionBy("lead_id", "lead_stage").orderBy("span")
    opens = F.coalesce(F.col("first") - F.lag("last").over(order) > PAUSE, F.lit(True))
    bursts = spans.withColumn("opens", opens.cast("long")).withColumn("burst", F.sum("opens").over(order))
    return bursts.groupBy("lead_id", "lead_stage", "burst").agg(
        F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"),
        F.sum("n_calls").alias("n_calls"), F.bool_or("reached").alias("reached"),
    ).drop("burst")


# Reference SQL (DuckDB): every call in order, without any grouping first.
CALL_BURSTS_SQL = f"""
WITH calls AS (SELECT DISTINCT * FROM interactions),
     marked AS (SELECT *, logged_at - lag(logged_at) OVER w <= INTERVAL 48 HOUR AS goes_on FROM calls WINDOW w AS (PARTITION BY lead_id, lead_stage ORDER BY logged_at, call_id)),
     numbered AS (SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY lead_id, lead_stage ORDER BY logged_at, call_id) AS burst FROM marked)
SELECT lead_id, lead_stage, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS n_calls, bool_or(coalesce(call_status = '{SUCCESSFUL}', false)) AS reached
FROM numbered GROUP BY lead_id, lead_stage, burst
"""
