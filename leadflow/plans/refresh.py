"""Keep the dashboard's lead table up to date as deliveries of raw rows arrive.

``store`` holds the delivered rows (``rows/<table>/<label>``) and one
version of the lead table per delivery (``model/<label>``), each written
once.  A job that was stopped is run again with the same label: what is
written stays, and a delivery that is complete is never applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.spread import spread
from leadflow.operators.dashboard import dashboard_model, lead_calls, lead_reasons, lead_table
from leadflow.operators.funnel import LEAD
from leadflow.sources.committed import committed_attempt, committed_units, read_unit, write_once


def next_lead_table(before: DataFrame | None, delivered: dict[str, DataFrame], rows: dict[str, DataFrame]) -> DataFrame:
    """The lead table over all ``rows``, given the one before the last delivery.

    New rows of leads, demos or assignments can change any record, through
    the commonest spellings and the means that replace outliers.  Calls and
    reasons only change the leads they name, so only those are worked out
    again; their part of the call log is all that is shuffled.
    """
    if before is None or any(delivered[name].take(1) for name in ("leads", "demos", "assignments")):
        return dashboard_model(*(rows[name] for name in ("leads", "demos", "reasons", "assignments", "interactions")))
    named = spread(delivered["interactions"].select(LEAD).union(delivered["reasons"].select(LEAD)).distinct(), LEAD)
    profiles = before.join(named, LEAD, "left_semi").withColumn("has_demo", F.col("exit_stage") != "Dropped at Demo Stage").drop("n_calls", "exit_stage", "drop_reason")
    calls, reasons = (rows[name].join(named, LEAD, "left_semi") for name in ("interactions", "reasons"))
    return before.join(named, LEAD, "left_anti").unionByName(lead_table(profiles, lead_calls(calls), lead_reasons(reasons)))


def record_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Leads whose record differs, with the calls, exit stage and drop-out reason of both."""
    told = ["n_calls", "exit_stage", "drop_reason"]
    old = spread(before, LEAD).select(LEAD, F.struct(*before.columns).alias("old"))
    new = after.select(LEAD, F.struct(*before.columns).alias("new"))
    changed = old.join(new, LEAD, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return changed.select(LEAD, *[c for name in told for c in (F.col(f"old.{name}").alias(f"{name}_before"), F.col(f"new.{name}"))])


def apply_delivery(delivered: dict[str, DataFrame], label: str, store: str) -> DataFrame:
    """Add a delivery of the five raw tables to the store; return the leads whose record it changed.

    Labels sort in the order of the deliveries.
    """
    spark = delivered["leads"].sparkSession
    for name, df in delivered.items():
        write_once(df, f"{store}/rows/{name}/{label}")
    so_far = lambda parent: [unit for unit in committed_units(spark, parent) if unit.rsplit("/", 1)[1] <= label]
    earlier = [unit for unit in so_far(f"{store}/model") if not unit.endswith(f"/{label}")]
    before = read_unit(spark, earlier[-1]) if earlier else None
    rows = {name: spark.read.schema(df.schema).parquet(*[committed_attempt(spark, unit) for unit in so_far(f"{store}/rows/{name}")]) for name, df in delivered.items()}
    arrived = {name: read_unit(spark, f"{store}/rows/{name}/{label}") for name in delivered}
    write_once(next_lead_table(before, arrived, rows), f"{store}/model/{label}")
    after = read_unit(spark, f"{store}/model/{label}")
    return record_changes(after.limit(0) if before is None else before, after)
