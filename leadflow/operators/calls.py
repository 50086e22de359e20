"""Call-log operators: journeys, stage transitions, delays and call volumes.

The call log is the largest table and one house lead holds a large share
of it.  Per-lead orderings therefore never sort a whole lead in one task:
:func:`with_next_call` orders calls inside (lead, time bucket) chunks and
stitches the chunk boundaries with a second, much smaller window, so a
hot lead is spread over as many tasks as it has busy hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.dates import parse_date_text
from leadflow.functions.stages import REASON_POST_DEMO, STAGES, is_successful

# Width of the time buckets that split a lead's calls for ordering.
HOUR_MICROS = 3_600_000_000


def distinct_calls(interactions: DataFrame) -> DataFrame:
    """One row per call id (rows equal in ``call_id`` are copies)."""
    return interactions.dropDuplicates(["call_id"])


def with_next_call(
    calls: DataFrame,
    carry: list[str],
    key: str = "lead_id",
    ts: str = "logged_at",
    tiebreak: str = "call_id",
    bucket_micros: int = HOUR_MICROS,
    drop_copies: bool = False,
    key_mins: dict[str, Column] | None = None,
) -> DataFrame:
    """Adds ``next``: a struct of ``carry`` columns of the key's following call.

    Calls are ordered by (``ts``, ``tiebreak``) within each ``key``; the
    last call of a key gets a null ``next``.  Ordering runs per
    (key, bucket) chunk, then each chunk's last call takes the first call
    of the key's next non-empty chunk.

    With ``drop_copies``, rows repeating the previous row's ``tiebreak``
    are dropped first.  Copies of a call share its key and time, so they
    sit next to each other in the same chunk, and no separate shuffle is
    needed to remove them.

    Rows with a null key belong to no key's order and are left out.  Doing
    so explicitly also keeps the chunk ordering a single shuffle: the chunk
    firsts and the rows come from identical plans, so the shuffled call log
    is reused rather than shuffled a second time.

    ``key_mins`` adds, per name, the least non-null value of an expression
    over all of a key's rows (after copies are dropped).  It is folded into
    the chunk-level step, so a per-key fact costs no extra shuffle of the
    rows.
    """
    key_mins = key_mins or {}
    bucket = F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_micros))
    chunked = calls.where(F.col(key).isNotNull()).withColumn("_bucket", bucket)
    inner = Window.partitionBy(key, "_bucket").orderBy(ts, tiebreak)
    if drop_copies:
        chunked = (
            chunked.withColumn("_copy", F.coalesce(F.lag(tiebreak).over(inner) == F.col(tiebreak), F.lit(False)))
            .where(~F.col("_copy"))
            .drop("_copy")
        )
    chunked = chunked.withColumn("_next_inside", F.lead(F.struct(*carry)).over(inner))
    firsts = chunked.groupBy(key, "_bucket").agg(
        F.min_by(F.struct(*carry), F.struct(F.col(ts), F.col(tiebreak))).alias("_first"),
        *[F.min(expr).alias(name) for name, expr in key_mins.items()],
    )
    following = firsts.select(
        key,
        "_bucket",
        F.lead("_first").over(Window.partitionBy(key).orderBy("_bucket")).alias("_next_chunk"),
        *[F.min(name).over(Window.partitionBy(key)).alias(name) for name in key_mins],
    )
    return (
        chunked.join(following, [key, "_bucket"], "left")
        .withColumn("next", F.coalesce("_next_inside", "_next_chunk"))
        .drop("_bucket", "_next_inside", "_next_chunk")
    )


def lead_journey(interactions: DataFrame) -> DataFrame:
    """Each called lead's calls as one list ordered by log time, then call id.

    Copies of a call are equal rows, so a set of call structs holds each
    call once; the set is built with partial aggregation, which drops
    copies before the shuffle.  The list of a lead is one output value, so
    a lead with very many calls yields a large row by definition.
    """
    calls = interactions.select(
        "lead_id",
        F.struct(
            "logged_at",
            "call_id",
            parse_date_text(F.col("call_done_date")).alias("call_date"),
            "lead_stage",
            "call_reason",
            "call_status",
        ).alias("call"),
    )
    per_lead = calls.groupBy("lead_id").agg(F.array_sort(F.collect_set("call")).alias("_calls"))
    journey = F.transform(
        "_calls",
        lambda c: F.struct(
            c["call_id"].alias("call_id"),
            c["call_date"].alias("call_date"),
            c["lead_stage"].alias("lead_stage"),
            c["call_reason"].alias("call_reason"),
            c["call_status"].alias("call_status"),
        ),
    )
    return per_lead.select("lead_id", F.size("_calls").cast("long").alias("n_calls"), journey.alias("journey"))


def stage_transitions(interactions: DataFrame) -> DataFrame:
    """Counts of consecutive call pairs per (from stage, to stage); null is a stage."""
    pairs = with_next_call(
        interactions.select("lead_id", "logged_at", "call_id", "lead_stage"), ["lead_stage"], drop_copies=True
    ).where(F.col("next").isNotNull())
    return pairs.groupBy(
        F.col("lead_stage").alias("from_stage"), F.col("next.lead_stage").alias("to_stage")
    ).agg(F.count("*").alias("n_transitions"), F.count_distinct("lead_id").alias("n_leads"))


def calls_per_lead_histogram(interactions: DataFrame) -> DataFrame:
    """How many leads have exactly n distinct calls, for each n that occurs."""
    per_lead = interactions.groupBy("lead_id").agg(F.count_distinct("call_id").alias("n_calls"))
    return per_lead.groupBy("n_calls").agg(F.count("*").alias("n_leads"))


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def weekly_call_volume(interactions: DataFrame) -> DataFrame:
    """Rows, distinct calls and distinct leads per calendar week and call status."""
    dated = interactions.withColumn("_d", parse_date_text(F.col("call_done_date"))).where(
        F.col("_d").isNotNull()
    )
    return dated.groupBy(week_start(F.col("_d")).alias("week_start"), "call_status").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("call_id").alias("n_calls"),
        F.count_distinct("lead_id").alias("n_leads"),
    )


def first_successful_call(interactions: DataFrame, condition: Column | None = None) -> DataFrame:
    """Per lead, the least valid call date of its successful calls (optionally filtered)."""
    ok = is_successful(F.col("call_status"))
    if condition is not None:
        ok = ok & F.coalesce(condition, F.lit(False))
    return (
        interactions.where(ok)
        .select("lead_id", parse_date_text(F.col("call_done_date")).alias("_d"))
        .where(F.col("_d").isNotNull())
        .groupBy("lead_id")
        .agg(F.min("_d").alias("first_date"))
    )


def first_contact_delay(assignments: DataFrame, interactions: DataFrame) -> DataFrame:
    """Days from assignment to the first successful call, per junior manager."""
    starts = (
        assignments.select("jnr_sm_id", "lead_id", parse_date_text(F.col("assigned_date")).alias("_d"))
        .where(F.col("_d").isNotNull())
        .groupBy("jnr_sm_id", "lead_id")
        .agg(F.min("_d").alias("start"))
    )
    delays = starts.join(first_successful_call(interactions), "lead_id").withColumn(
        "delay", F.datediff("first_date", "start")
    )
    return delays.groupBy("jnr_sm_id").agg(
        F.count("*").alias("n_leads"),
        F.avg("delay").alias("avg_delay_days"),
        F.max("delay").alias("max_delay_days"),
    )


def demo_to_followup_delay(demos: DataFrame, interactions: DataFrame) -> DataFrame:
    """Per lead, days from the first demo view to the first successful post-demo call."""
    demo_dates = (
        demos.select("lead_id", parse_date_text(F.col("demo_watched_date")).alias("_d"))
        .where(F.col("_d").isNotNull())
        .groupBy("lead_id")
        .agg(F.min("_d").alias("demo_date"))
    )
    followups = first_successful_call(
        interactions, F.col("call_reason") == REASON_POST_DEMO
    ).withColumnRenamed("first_date", "followup_date")
    return demo_dates.join(followups, "lead_id").withColumn(
        "delay_days", F.datediff("followup_date", "demo_date")
    )


def top_called_leads(interactions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` leads with the most call rows (duplicates included).

    Counts are exact: a partial aggregation per lead, then a top-k that
    keeps only ``k`` rows per partition before the final merge.
    """
    return (
        interactions.groupBy("lead_id")
        .agg(F.count("*").alias("n_calls_estimate"))
        .orderBy(F.col("n_calls_estimate").desc(), F.col("lead_id"))
        .limit(k)
    )


def approx_distinct_leads_by_stage(interactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct leads per call stage (relative s.d. ``rsd``)."""
    return (
        interactions.where(F.col("lead_stage").isNotNull())
        .groupBy("lead_stage")
        .agg(F.approx_count_distinct("lead_id", rsd).cast("double").alias("n_leads_estimate"))
    )


def approx_watch_quantiles(demos: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of raw watched percentage per language."""
    q = F.percentile_approx("watched_percentage", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        demos.where(F.col("watched_percentage").isNotNull())
        .groupBy("language")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select(
            "language",
            "n",
            *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
        )
    )


def approx_time_to_convert_median(assignments: DataFrame, interactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median days from assignment to the first conversion-stage call, per cycle."""
    starts = (
        assignments.where(F.col("cycle").isNotNull())
        .select("cycle", "lead_id", parse_date_text(F.col("assigned_date")).alias("_d"))
        .where(F.col("_d").isNotNull())
        .groupBy("cycle", "lead_id")
        .agg(F.min("_d").alias("start"))
    )
    ends = (
        interactions.where(F.col("lead_stage") == "conversion")
        .select("lead_id", parse_date_text(F.col("call_done_date")).alias("_d"))
        .where(F.col("_d").isNotNull())
        .groupBy("lead_id")
        .agg(F.min("_d").alias("end"))
    )
    days = starts.join(ends, "lead_id").withColumn("days", F.datediff("end", "start"))
    return days.groupBy("cycle").agg(
        F.count("*").alias("n_converted"),
        F.percentile_approx("days", 0.5, accuracy).cast("int").alias("median_days"),
    )


# Reference SQL (DuckDB) over the raw call log.
def _valid_date(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END"
    )


CALLS_PER_LEAD_HISTOGRAM_SQL = """
SELECT n_calls, count(*) AS n_leads
FROM (SELECT lead_id, count(DISTINCT call_id) AS n_calls FROM interactions GROUP BY lead_id)
GROUP BY n_calls
"""

STAGE_TRANSITIONS_SQL = """
WITH c AS (SELECT DISTINCT ON (call_id) call_id, lead_id, lead_stage, logged_at FROM interactions),
     p AS (SELECT lead_id, lead_stage AS from_stage,
                  lead(lead_stage) OVER (PARTITION BY lead_id ORDER BY logged_at, call_id) AS to_stage,
                  lead(call_id) OVER (PARTITION BY lead_id ORDER BY logged_at, call_id) AS next_id
           FROM c)
SELECT from_stage, to_stage, count(*) AS n_transitions, count(DISTINCT lead_id) AS n_leads
FROM p WHERE next_id IS NOT NULL GROUP BY 1, 2
"""

WEEKLY_CALL_VOLUME_SQL = f"""
WITH d AS (SELECT *, {_valid_date('call_done_date')} AS d FROM interactions)
SELECT CAST(date_trunc('week', d) AS DATE) AS week_start, call_status,
       count(*) AS n_rows, count(DISTINCT call_id) AS n_calls, count(DISTINCT lead_id) AS n_leads
FROM d WHERE d IS NOT NULL GROUP BY 1, 2
"""

FIRST_CONTACT_DELAY_SQL = f"""
WITH s AS (SELECT jnr_sm_id, lead_id, min({_valid_date('assigned_date')}) AS start FROM assignments
           WHERE {_valid_date('assigned_date')} IS NOT NULL GROUP BY 1, 2),
     f AS (SELECT lead_id, min({_valid_date('call_done_date')}) AS first FROM interactions
           WHERE call_status = 'successful' AND {_valid_date('call_done_date')} IS NOT NULL GROUP BY 1)
SELECT jnr_sm_id, count(*) AS n_leads, avg(first - start) AS avg_delay_days,
       CAST(max(first - start) AS INTEGER) AS max_delay_days
FROM s JOIN f USING (lead_id) GROUP BY jnr_sm_id
"""

DEMO_TO_FOLLOWUP_DELAY_SQL = f"""
WITH d AS (SELECT lead_id, min({_valid_date('demo_watched_date')}) AS demo_date FROM demos
           WHERE {_valid_date('demo_watched_date')} IS NOT NULL GROUP BY 1),
     f AS (SELECT lead_id, min({_valid_date('call_done_date')}) AS followup_date FROM interactions
           WHERE call_status = 'successful' AND call_reason = 'post_demo_followup'
             AND {_valid_date('call_done_date')} IS NOT NULL GROUP BY 1)
SELECT lead_id, demo_date, followup_date, CAST(followup_date - demo_date AS INTEGER) AS delay_days
FROM d JOIN f USING (lead_id)
"""

TOP_CALLED_LEADS_SQL = """
SELECT lead_id, count(*) AS n_calls_estimate FROM interactions
GROUP BY lead_id ORDER BY n_calls_estimate DESC, lead_id LIMIT 20
"""


def stage_dwell_time(interactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Days between a lead's first calls at consecutive stages, summarised per stage pair.

    Per lead, the first valid call date at each of the four stages; for each
    adjacent pair (lead to awareness, awareness to consideration,
    consideration to conversion) where both exist, the days between them
    (negative when the later stage was called first).  One row per pair:
    leads, mean days and an approximate median.
    """
    day = parse_date_text(F.col("call_done_date"))
    firsts = interactions.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        *[F.min(F.when(F.col("lead_stage") == s, day)).alias(s) for s in STAGES]
    )
    pairs = F.array(*[
        F.struct(F.lit(f"{a}->{b}").alias("stage_pair"), F.datediff(F.col(b), F.col(a)).alias("days"))
        for a, b in zip(STAGES, STAGES[1:])
    ])
    gaps = firsts.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("days").isNotNull())
    return gaps.groupBy("stage_pair").agg(
        F.count("*").alias("n_leads"),
        F.avg("days").alias("mean_days"),
        F.percentile_approx("days", 0.5, accuracy).cast("int").alias("median_days"),
    )
