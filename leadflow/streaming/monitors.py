"""Running views over the streaming call log: stage funnel, daily counts, alerts.

All three are Structured Streaming queries with a checkpoint.  Their state
is kept in files that each micro-batch writes once under its own id, so it
survives a restart and a repeated micro-batch changes nothing.

* :func:`stream_stage_funnel` keeps, per stage, the distinct leads called
  and reached: a micro-batch stores the (stage, lead) marks that no earlier
  one had and adds their number to the running counts.
* :func:`stream_daily_counts` counts calls per call day and stage.  A row
  is late, and dropped, when it was logged eight or more days after
  midnight UTC of its call day; the rule uses the row's own values, so
  arrival order does not matter.  Days that can no longer receive rows
  are appended to a table of finished days.
* :func:`stream_unreached_alerts` raises one alert per (lead, stage) whose
  first three calls all failed, keeping at most three calls per key and
  deciding only when all files that have arrived are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions.dates import parse_date_text
from leadflow.functions.spread import spread
from leadflow.functions.stages import is_successful
from leadflow.sources.committed import committed_units, read_unit, write_once
from leadflow.streaming.call_log import read_call_stream

DAY_MICROS = 86_400_000_000
LATE_AFTER_DAYS = 8


def _run(query) -> None:
    query.awaitTermination()


def _before(units: list[str], batch: str) -> list[str]:
    return [unit for unit in units if unit.rsplit("/", 1)[1] < batch]


def _new_marks(marks: DataFrame, out_dir: str, batch: str) -> DataFrame:
    """Store and return the distinct marks of a micro-batch that no earlier one had (nulls equal nulls)."""
    spark = marks.sparkSession
    fresh = marks.distinct()
    earlier = _before(committed_units(spark, f"{out_dir}/marks", "b="), batch)
    if earlier:
        seen = _read_units(spark, earlier)
        fresh = fresh.join(seen, [fresh[c].eqNullSafe(seen[c]) for c in marks.columns], "left_anti")
    write_once(fresh, f"{out_dir}/marks/{batch}")
    return read_unit(spark, f"{out_dir}/marks/{batch}")


def _add_to_snapshot(counts: DataFrame, out_dir: str, batch: str, keys: list[str]) -> None:
    """Store the running counts after a micro-batch: its own added to those before it."""
    spark = counts.sparkSession
    earlier = _before(committed_units(spark, f"{out_dir}/snapshots", "b="), batch)
    if earlier:
        total = [(F.max if c == "last_logged_at" else F.sum)(c).alias(c) for c in counts.columns if c not in keys]
        counts = counts.unionByName(read_unit(spark, earlier[-1])).groupBy(*keys).agg(*total)
    write_once(counts, f"{out_dir}/snapshots/{batch}")


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame | None:
    units = committed_units(spark, f"{out_dir}/snapshots", "b=")
    return read_unit(spark, units[-1]) if units else None


# Stage funnel --------------------------------------------------------------------

def stage_funnel_marks(calls: DataFrame) -> DataFrame:
    """(stage, lead, kind) marks: 'any' for every call, 'reached' for successful ones."""
    staged = calls.where(F.col("lead_stage").isNotNull() & F.col("lead_id").isNotNull())
    any_call = staged.select("lead_stage", "lead_id", F.lit("any").alias("kind"))
    reached = staged.where(is_successful(F.col("call_status"))).select(
        "lead_stage", "lead_id", F.lit("reached").alias("kind")
    )
    return any_call.unionByName(reached)


def count_marks(marks: DataFrame) -> DataFrame:
    return marks.groupBy("lead_stage").agg(
        F.count_if(F.col("kind") == "any").alias("n_leads"),
        F.count_if(F.col("kind") == "reached").alias("n_leads_reached"),
    )


def stage_funnel(calls: DataFrame) -> DataFrame:
    """The stage funnel over a bounded set of calls."""
    return count_marks(stage_funnel_marks(calls).distinct())


def stream_stage_funnel(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Run the streaming stage funnel over the arrived files; return the latest result."""
    marks = stage_funnel_marks(read_call_stream(spark, landing, files_per_batch))

    def count(df: DataFrame, batch_id: int) -> None:
        batch = f"b={batch_id:012d}"
        _add_to_snapshot(count_marks(_new_marks(df, out_dir, batch)), out_dir, batch, ["lead_stage"])

    _run(marks.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    latest = latest_snapshot(spark, out_dir)
    return latest if latest is not None else count_marks(spark.createDataFrame([], marks.schema))


# Daily counts --------------------------------------------------------------------

def kept_daily_rows(calls: DataFrame) -> DataFrame:
    """Rows with a valid call date that were logged before call day + 8 days (UTC)."""
    day = parse_date_text(F.col("call_done_date"))
    deadline = (F.unix_date(day).cast("long") + LATE_AFTER_DAYS) * F.lit(DAY_MICROS)
    return (
        calls.withColumn("call_date", day)
        .where(F.col("call_date").isNotNull() & (F.unix_micros("logged_at") < deadline))
        .select("call_date", "lead_stage", "lead_id", "logged_at",
                is_successful(F.col("call_status")).alias("successful"))
    )


def _daily_parts(kept: DataFrame, distinct_leads: DataFrame) -> DataFrame:
    calls = kept.select("call_date", "lead_stage", "logged_at", "successful", F.lit("call").alias("kind"))
    leads = distinct_leads.select(
        "call_date", "lead_stage", F.lit(None).cast("timestamp").alias("logged_at"), F.lit(False).alias("successful"), F.lit("lead").alias("kind")
    )
    return calls.unionByName(leads).groupBy("call_date", "lead_stage").agg(
        F.count_if(F.col("kind") == "call").alias("n_calls"),
        F.count_if((F.col("kind") == "call") & F.col("successful")).alias("n_successful"),
        F.count_if(F.col("kind") == "lead").alias("n_leads"),
        F.max("logged_at").alias("last_logged_at"),
    )


def daily_counts(calls: DataFrame) -> DataFrame:
    """Daily counts over a bounded set of calls."""
    kept = kept_daily_rows(calls)
    return _daily_parts(kept, kept.dropDuplicates(["call_date", "lead_stage", "lead_id"])).drop("last_logged_at")


def _append_finished_days(spark: SparkSession, out_dir: str) -> None:
    """Append the days of the newest snapshot that can no longer change.

    Called when all files that have arrived are read: a day counts as
    finished by the newest log time, and rows of older log times may stand
    in any file of the same delivery.
    """
    snapshots = committed_units(spark, f"{out_dir}/snapshots", "b=")
    if not snapshots:
        return
    snapshot = read_unit(spark, snapshots[-1])
    # The snapshot has one row per (day, stage), so its newest log time is a cheap scalar.
    horizon = snapshot.agg(F.max(F.unix_micros("last_logged_at"))).first()[0]
    if horizon is None:
        return
    finished = snapshot.where(
        (F.unix_date("call_date").cast("long") + LATE_AFTER_DAYS) * F.lit(DAY_MICROS) <= F.lit(horizon)
    ).drop("last_logged_at")
    done = committed_units(spark, f"{out_dir}/finished_days", "b=")
    if done:
        already = _read_units(spark, done).select("call_date").distinct()
        finished = finished.join(already, "call_date", "left_anti")
    write_once(finished, f"{out_dir}/finished_days/{snapshots[-1].rsplit('/', 1)[1]}")


def _read_units(spark: SparkSession, units: list[str]) -> DataFrame:
    frames = [read_unit(spark, u) for u in units]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stream_daily_counts(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Run the streaming daily counts; return the latest result for every day."""
    kept = kept_daily_rows(read_call_stream(spark, landing, files_per_batch))

    def count(df: DataFrame, batch_id: int) -> None:
        batch = f"b={batch_id:012d}"
        leads = _new_marks(df.select("call_date", "lead_stage", "lead_id"), out_dir, batch)
        _add_to_snapshot(_daily_parts(df, leads), out_dir, batch, ["call_date", "lead_stage"])

    _run(kept.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _append_finished_days(spark, out_dir)
    latest = latest_snapshot(spark, out_dir)
    if latest is None:
        return daily_counts(spark.createDataFrame([], read_call_stream(spark, landing).schema))
    return latest.drop("last_logged_at")


def finished_days(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The table of finished days written by :func:`stream_daily_counts`."""
    units = committed_units(spark, f"{out_dir}/finished_days", "b=")
    return _read_units(spark, units) if units else None


# Unreached alerts --------------------------------------------------------------------

FIRST_CALLS = 3
# The calls of one lead and stage are first looked through in so many parts.
CALL_PARTS = 16


def first_calls(calls: DataFrame) -> DataFrame:
    """The three earliest distinct calls of every lead and stage.

    They are among the earliest of each part of the calls, so a hot lead is
    first reduced in many parts.  Copies of a call fall in one part and share
    a rank.
    """
    def earliest(rows: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("logged_at", "call_id")
        return spread(rows, *keys).withColumn("_n", F.dense_rank().over(order)).where(F.col("_n") <= FIRST_CALLS).drop("_n")

    parts = calls.withColumn("_part", F.pmod(F.xxhash64("call_id"), F.lit(CALL_PARTS)))
    return earliest(earliest(parts, "lead_id", "lead_stage", "_part").drop("_part"), "lead_id", "lead_stage").distinct()


def _alerts(firsts: DataFrame) -> DataFrame:
    """Keys whose three first calls all failed."""
    per_key = spread(firsts, "lead_id", "lead_stage").groupBy("lead_id", "lead_stage").agg(
        F.count("*").alias("_k"), F.bool_and("failed").alias("_all_failed"), F.max("logged_at").alias("alerted_at")
    )
    return per_key.where((F.col("_k") == FIRST_CALLS) & F.col("_all_failed")).select("lead_id", "lead_stage", "alerted_at")


def stream_unreached_alerts(spark: SparkSession, landing: str, alerts_dir: str, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Run the alert stream below ``alerts_dir``; return every alert raised so far.

    Micro-batches only collect each key's first calls.  Alerts are decided
    after all files that have arrived are read, so it does not matter how a
    delivery is split into files.  An alert is written once and stays.
    """
    calls = read_call_stream(spark, landing, files_per_batch).where(
        F.col("lead_stage").isNotNull() & F.col("lead_id").isNotNull()
    ).select("lead_id", "lead_stage", "call_id", "logged_at", (~is_successful(F.col("call_status"))).alias("failed"))

    def collect(df: DataFrame, batch_id: int) -> None:
        write_once(first_calls(df), f"{alerts_dir}/firsts/b={batch_id:012d}")

    _run(calls.writeStream.foreachBatch(collect).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    read = committed_units(spark, f"{alerts_dir}/firsts", "b=")
    if read:
        last = read[-1].rsplit("/", 1)[1]
        merged = committed_units(spark, f"{alerts_dir}/merged", "b=")
        newer = [u for u in read if not merged or u.rsplit("/", 1)[1] > merged[-1].rsplit("/", 1)[1]]
        if newer:
            units = merged[-1:] + newer
            firsts = _read_units(spark, units)
            write_once(first_calls(firsts) if len(units) > 1 else firsts, f"{alerts_dir}/merged/{last}")
        raised = _alerts(read_unit(spark, f"{alerts_dir}/merged/{last}"))
        earlier = [u for u in committed_units(spark, f"{alerts_dir}/alerts", "b=") if not u.endswith(last)]
        if earlier:
            raised = raised.join(_read_units(spark, earlier), ["lead_id", "lead_stage"], "left_anti")
        write_once(raised, f"{alerts_dir}/alerts/{last}")
        return _read_units(spark, committed_units(spark, f"{alerts_dir}/alerts", "b="))
    return spark.createDataFrame([], "lead_id string, lead_stage string, alerted_at timestamp")


def unreached_alerts(calls: DataFrame) -> DataFrame:
    """The alerts over a bounded set of calls, computed with windows (for checking)."""
    distinct = calls.where(F.col("lead_stage").isNotNull()).dropDuplicates(["call_id"])
    w = Window.partitionBy("lead_id", "lead_stage").orderBy("logged_at", "call_id")
    first = distinct.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= FIRST_CALLS)
    return (
        first.groupBy("lead_id", "lead_stage")
        .agg(
            F.count("*").alias("_k"),
            F.bool_and(~is_successful(F.col("call_status"))).alias("_all_failed"),
            F.max("logged_at").alias("alerted_at"),
        )
        .where((F.col("_k") == FIRST_CALLS) & F.col("_all_failed"))
        .select("lead_id", "lead_stage", "alerted_at")
    )
