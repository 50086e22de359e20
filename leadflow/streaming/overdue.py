"""Alerts for interested leads that nobody follows up within seven days, as the call log streams in.

Each micro-batch is reduced to *marks*: its latest log time, its interested
calls, and per lead and week the first and the last follow-up.  These two
settle every question: seven days from a call cover the rest of its week
and the start of the next, so there is a follow-up among them if the last
one of the first week is not before the call, or the first one of the
second week is not after the deadline.  A lead with very many calls
therefore costs two marks a week.

A run ends with one write that holds the new alerts together with the marks
still needed, so a stopped run neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.stages import REASON_INTERESTED, REASON_TO_CONVERT
from leadflow.sources.committed import committed_attempt, committed_units, read_unit, write_once
from leadflow.streaming.call_log import read_call_stream

WEEK = 7 * 24 * 3600 * 1_000_000  # in microseconds, as all times here
KEYS = ["kind", "lead_id", "call_id", "week"]
MARKS = "kind string, lead_id string, call_id long, week long, earliest long, latest long"


def merged(marks: DataFrame) -> DataFrame:
    """One mark per key, from the earliest to the latest time."""
    return marks.groupBy(*KEYS).agg(F.min("earliest").alias("earliest"), F.max("latest").alias("latest"))


def call_marks(calls: DataFrame) -> DataFrame:
    """The marks of a set of calls; copies of a call leave the same marks."""
    at = F.unix_micros("logged_at")
    week = F.floor(at / WEEK)

    def mark(kind: str, lead: Column, call: Column, week: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), lead.alias("lead_id"), call.cast("long").alias("call_id"), week.cast("long").alias("week"))

    none = F.lit(None)
    is_interested = (F.col("lead_stage") == "consideration") & (F.col("call_reason") == REASON_INTERESTED)
    marks = F.array_compact(F.array(
        mark("log", none.cast("string"), none, none),
        F.when(is_interested, mark("interested", F.col("lead_id"), F.col("call_id"), week)),
        F.when(F.col("call_reason") == REASON_TO_CONVERT, mark("followup", F.col("lead_id"), none, week)),
    ))
    return merged(calls.select(F.explode(marks).alias("mark"), at.alias("earliest"), at.alias("latest")).select("mark.*", "earliest", "latest"))


def decide(marks: DataFrame, decided_to: int | None) -> DataFrame:
    """The marks still open, and the overdue calls as marks of kind ``alert``.

    ``decided_to`` is the log time that the last decision went up to.
    Calls whose deadline it had passed are copies that came again.
    """
    log_time = marks.where("kind = 'log'").agg(F.max("latest")).first()[0]
    interested = marks.where("kind = 'interested'")
    if decided_to is not None:
        interested = interested.where(F.col("earliest") + WEEK >= decided_to)
    passed = F.col("earliest") + WEEK < log_time
    followups = marks.where("kind = 'followup'")
    same = followups.select("lead_id", "week", F.col("latest").alias("last_in_week"))
    following = followups.select("lead_id", (F.col("week") - 1).alias("week"), F.col("earliest").alias("first_in_next"))
    followed = (F.col("last_in_week") >= F.col("earliest")) | (F.col("first_in_next") <= F.col("earliest") + WEEK)
    checked = interested.where(passed).join(same, ["lead_id", "week"], "left").join(following, ["lead_id", "week"], "left")
    alerts = checked.where(~F.coalesce(followed, F.lit(False))).withColumn("kind", F.lit("alert")).select(marks.columns)
    still_open = interested.where(~passed)
    needed = marks.where((F.col("kind") == "log") | ((F.col("kind") == "followup") & (F.col("latest") >= log_time - WEEK)))
    return alerts.unionByName(still_open).unionByName(needed)


def stream_overdue_followups(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Read the call records that have arrived; return every alert raised so far.

    A row gives call_id, lead_id, interested_at and overdue_since, seven
    days later.  A call is overdue once the log has a later record than its
    deadline.  Deliveries come in the order of the log; within one, files
    may come in any order, because alerts are decided when all are read.
    """
    def collect(df: DataFrame, batch_id: int) -> None:
        write_once(call_marks(df), f"{out_dir}/marks/b={batch_id:012d}")

    stream = read_call_stream(spark, landing, files_per_batch).writeStream.foreachBatch(collect)
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()

    number = lambda unit: unit.rsplit("/", 1)[1]
    states = committed_units(spark, f"{out_dir}/states", "b=")
    new = [unit for unit in committed_units(spark, f"{out_dir}/marks", "b=") if not states or number(unit) > number(states[-1])]
    if new:
        paths = [committed_attempt(spark, unit) for unit in new]
        marks, decided_to = spark.read.parquet(*paths), None
        if states:
            before = read_unit(spark, states[-1]).select(marks.columns).where("kind != 'alert'")
            decided_to = before.where("kind = 'log'").agg(F.max("latest")).first()[0]
            marks = marks.unionByName(before)
        marks = merged(marks)
        if not marks.isEmpty():
            write_once(decide(marks, decided_to), f"{out_dir}/states/{number(new[-1])}")
            states = committed_units(spark, f"{out_dir}/states", "b=")
    written = spark.read.schema(MARKS).parquet(*[committed_attempt(spark, unit) for unit in states]) if states else spark.createDataFrame([], MARKS)
    since = F.timestamp_micros(F.col("earliest") + WEEK)
    return written.where("kind = 'alert'").select("call_id", "lead_id", F.timestamp_micros("earliest").alias("interested_at"), since.alias("overdue_since"))


# Reference SQL (DuckDB) over the whole call log.
OVERDUE_FOLLOWUPS_SQL = f"""
SELECT DISTINCT call_id, lead_id, logged_at AS interested_at, logged_at + INTERVAL 168 HOUR AS overdue_since
FROM interactions i
WHERE lead_stage = 'consideration' AND call_reason = '{REASON_INTERESTED}'
  AND logged_at + INTERVAL 168 HOUR < (SELECT max(logged_at) FROM interactions)
  AND NOT EXISTS (SELECT 1 FROM interactions f WHERE f.lead_id = i.lead_id AND f.call_reason = '{REASON_TO_CONVERT}'
                  AND f.logged_at BETWEEN i.logged_at AND i.logged_at + INTERVAL 168 HOUR)
"""
