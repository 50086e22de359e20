"""Keeping the stored call log and the per-lead call status up to date.

Call records arrive as files in a landing folder (one or more files per
delivery).  Both jobs are Structured Streaming queries with a checkpoint,
so a stopped job resumes after the last committed micro-batch:

* :func:`append_call_log` copies new records to the stored call table with
  the Parquet file sink, whose commit log makes each micro-batch appear
  exactly once, never overwritten and never repeated.
* :func:`upsert_lead_status` merges each micro-batch into a status table
  keyed by ``lead_id``, merge-on-read: micro-batch ``k`` appends only its
  own per-lead partial status (``delta/b=k``), so its cost follows the
  batch, not the table; every ``compact_every`` batches the deltas are
  folded into a new base (``base/b=k``).  Readers merge the newest base
  with the deltas after it.  Every unit is written once under its batch
  id, so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.dates import parse_date_text
from leadflow.functions.stages import is_successful, stage_name, stage_rank
from leadflow.schemas import INTERACTIONS
from leadflow.sources.committed import committed_units, read_unit, write_once


# A micro-batch takes this much of the arrived files, however many they are.
BATCH_BYTES = 1 << 30


def read_call_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The call records of a landing folder (or glob) as a stream, oldest files first.

    Micro-batches are bounded by size, so that all tasks have work and many
    small files don't mean many micro-batches; ``files_per_batch`` bounds
    them by the number of files instead.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(INTERACTIONS).option(*limit).parquet(landing)


def append_call_log(spark: SparkSession, landing: str, table_dir: str, checkpoint: str,
                    files_per_batch: int = 1) -> DataFrame:
    """Append every record that has arrived to the stored call table; return the table.

    Runs until the landing folder is drained (``availableNow``), then stops.
    """
    query = (
        read_call_stream(spark, landing, files_per_batch)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(INTERACTIONS).parquet(table_dir)


def summarize_calls(calls: DataFrame) -> DataFrame:
    """Per-lead status of a set of call rows, in a form that merges by aggregation."""
    call_date = parse_date_text(F.col("call_done_date"))
    return calls.groupBy("lead_id").agg(
        F.max(stage_rank(F.col("lead_stage"))).alias("furthest_rank"),
        F.count("*").alias("n_calls"),
        F.count_if(is_successful(F.col("call_status"))).alias("n_successful"),
        F.min(call_date).alias("first_call_date"),
        F.max(call_date).alias("last_call_date"),
        F.max("logged_at").alias("last_logged_at"),
    )


def merge_status(*statuses: DataFrame) -> DataFrame:
    """Merge per-lead statuses: furthest stage, summed counts, widest date range."""
    union = statuses[0]
    for s in statuses[1:]:
        union = union.unionByName(s)
    return union.groupBy("lead_id").agg(
        F.max("furthest_rank").alias("furthest_rank"),
        F.sum("n_calls").alias("n_calls"),
        F.sum("n_successful").alias("n_successful"),
        F.min("first_call_date").alias("first_call_date"),
        F.max("last_call_date").alias("last_call_date"),
        F.max("last_logged_at").alias("last_logged_at"),
    )


def status_view(status: DataFrame) -> DataFrame:
    """The status table as readers see it, with the stage named."""
    return status.select(
        "lead_id",
        stage_name(F.col("furthest_rank")).alias("furthest_stage"),
        F.col("n_calls").cast("long").alias("n_calls"),
        F.col("n_successful").cast("long").alias("n_successful"),
        "first_call_date",
        "last_call_date",
        "last_logged_at",
    )


def _unit(kind: str, batch_id: int) -> str:
    return f"{kind}/b={batch_id:012d}"


def _batch_of(unit: str) -> int:
    return int(unit.rsplit("b=", 1)[1])


def current_status(spark: SparkSession, state_dir: str, upto: int | None = None) -> DataFrame | None:
    """The merged status over every committed batch (up to batch ``upto``), or None.

    It is the newest base merged with the deltas written after it.
    """
    bases = [u for u in committed_units(spark, f"{state_dir}/base", "b=") if upto is None or _batch_of(u) <= upto]
    since = _batch_of(bases[-1]) if bases else -1
    deltas = [
        u for u in committed_units(spark, f"{state_dir}/delta", "b=")
        if since < _batch_of(u) and (upto is None or _batch_of(u) <= upto)
    ]
    parts = ([read_unit(spark, bases[-1])] if bases else []) + [read_unit(spark, u) for u in deltas]
    if not parts:
        return None
    return merge_status(*parts) if len(parts) > 1 else parts[0]


def merge_batch(spark: SparkSession, state_dir: str, batch: DataFrame, batch_id: int,
                compact_every: int = 16) -> None:
    """Record one micro-batch exactly once; fold the deltas into a base every ``compact_every`` batches."""
    write_once(summarize_calls(batch), f"{state_dir}/{_unit('delta', batch_id)}")
    if (batch_id + 1) % compact_every == 0:
        write_once(current_status(spark, state_dir, upto=batch_id), f"{state_dir}/{_unit('base', batch_id)}")


def upsert_lead_status(spark: SparkSession, landing: str, state_dir: str, checkpoint: str,
                       files_per_batch: int = 1, compact_every: int = 16) -> DataFrame:
    """Merge every arrived micro-batch into the status table; return the merged table."""
    query = (
        read_call_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(
            lambda df, batch_id: merge_batch(spark, state_dir, df, batch_id, compact_every)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    status = current_status(spark, state_dir)
    if status is None:
        status = summarize_calls(spark.createDataFrame([], INTERACTIONS))
    return status_view(status)


def lead_status(interactions: DataFrame) -> DataFrame:
    """The status table computed over all call rows at once."""
    return status_view(summarize_calls(interactions))
