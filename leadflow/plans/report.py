"""The whole funnel analysis as one resumable run over the cleaned tables.

Each analysis is written as its own report table (a write-once unit), so
a run stopped half way is finished by running it again: reports already
written are left exactly as they are and only the missing ones run.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.config import new_run_dir
from leadflow.operators import cycles, engagement, funnel, opportunity, reasons, volumes
from leadflow.plans.loading import as_date_text, write_cleaned_tables
from leadflow.sources.committed import read_unit, write_once

Tables = dict[str, DataFrame]


def _contacted(stage: str, reason: str, name: str) -> Callable[[Tables], DataFrame]:
    return lambda t: engagement.contacted(t["interactions"], stage, reason, name)


def _by(reason: str, segment: str) -> Callable[[Tables], DataFrame]:
    return lambda t: reasons.reasons_by(t["reasons"], t["leads"], reason, segment)


def _by_age(reason: str) -> Callable[[Tables], DataFrame]:
    return lambda t: reasons.reasons_by_cleaned_age(t["reasons"], t["leads"], reason)


def _funnel_counts(t: Tables) -> DataFrame:
    """The stored funnel counts if there are any yet, else counted anew."""
    return t["funnel_counts"] if "funnel_counts" in t else funnel.funnel_counts(t["leads"], t["demos"], t["interactions"])


# The analyses of the funnel report, in the order they are written.
# An analysis also finds the reports written before it among its tables.
ANALYSES: dict[str, Callable[[Tables], DataFrame]] = {
    "total_leads": lambda t: volumes.total_leads(t["leads"]),
    "conversion_rate": lambda t: funnel.conversion_rate(t["leads"], t["interactions"]),
    "leads_per_cycle": lambda t: volumes.rows_by(t["assignments"], "cycle", dropna=False),
    "assignment_date_gaps": lambda t: cycles.assignment_date_gaps(t["assignments"]),
    "conversions_per_cycle": lambda t: funnel.conversions_per_cycle(t["assignments"], t["interactions"]),
    "funnel_reach": lambda t: funnel.funnel_reach(t["interactions"], t["demos"]),
    "funnel_counts": lambda t: funnel.funnel_counts(t["leads"], t["demos"], t["interactions"]),
    "funnel_drop_rates": lambda t: funnel.drop_rates(_funnel_counts(t)),
    "contacted_introduction": _contacted("lead", "lead_introduction", "total_leads_for_introduction"),
    "contacted_demo_schedule": _contacted("lead", "demo_schedule", "total_demo_scheduled_leads"),
    "demo_attendance": lambda t: engagement.demo_attendance(t["demos"]),
    "contacted_post_demo": _contacted(
        "awareness", "post_demo_followup", "total_contacted_leads_for_post_demo_follow_up"
    ),
    "contacted_to_consider": _contacted(
        "awareness", "followup_for_consideration", "total_contacted_leads_for_followup_to_consider"
    ),
    "unreached_awareness": lambda t: engagement.unreached(t["interactions"], "awareness"),
    "contacted_interested": _contacted(
        "consideration", "interested_for_conversion", "total_leads_interested_to_consider"
    ),
    "contacted_to_convert": _contacted(
        "consideration", "followup_for_conversion", "total_leads_followed_up_for_conversion"
    ),
    "unreached_consideration": lambda t: engagement.unreached(t["interactions"], "consideration"),
    "demo_reasons": lambda t: reasons.reason_counts(t["reasons"], reasons.DEMO),
    "consider_reasons": lambda t: reasons.reason_counts(
        t["reasons"], reasons.CONSIDER, "total_leads_not_interested_to_consider"
    ),
    "convert_reasons_by_education": _by(reasons.CONVERT, "current_education"),
    "demo_reasons_by_education": _by(reasons.DEMO, "current_education"),
    "demo_reasons_by_age": _by_age(reasons.DEMO),
    "demo_reasons_by_city": _by(reasons.DEMO, "current_city"),
    "consider_reasons_by_education": _by(reasons.CONSIDER, "current_education"),
    "consider_reasons_by_age": _by_age(reasons.CONSIDER),
    "consider_reasons_by_city": _by(reasons.CONSIDER, "current_city"),
    "convert_reasons_by_age": _by_age(reasons.CONVERT),
    "drop_rate_by_education": lambda t: funnel.drop_rate_by_education(t["leads"], t["interactions"]),
    "reason_share_by_education": lambda t: reasons.reason_share_by(
        t["reasons"], t["leads"], reasons.DEMO, "current_education"
    ),
    "exit_stage_by_education": lambda t: funnel.exit_stage_by(t["leads"], t["demos"], t["interactions"]),
    "recoverable_by_reason": lambda t: reasons.recoverable_by_reason(t["reasons"]),
    "dropped_before_demo": lambda t: opportunity.dropped_before_demo(t["leads"], t["demos"]),
    "missed_followups": lambda t: opportunity.missed_followups(t["interactions"]),
}


def run_reports(spark: SparkSession, cleaned: Tables, out_dir: str, only: list[str] | None = None) -> DataFrame:
    """Write every missing report table under ``out_dir/reports``; return (report_name, n_rows).

    ``only`` limits the run to some reports (the rest stay missing until a
    later run).  The row counts are read from the stored reports.
    """
    tables = {name: as_date_text(df) for name, df in cleaned.items()}
    names = [n for n in ANALYSES if only is None or n in only]
    for name in names:
        write_once(ANALYSES[name](tables), f"{out_dir}/reports/{name}")
        tables[name] = read_unit(spark, f"{out_dir}/reports/{name}")
    counts = [
        tables[name].agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("report_name"), "n_rows")
        for name in names
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def analysis_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw tables, store them, then write every report over the stored tables."""
    out_dir = out_dir or new_run_dir(spark, "analysis_report_run")
    cleaned = write_cleaned_tables(spark, data_dir, out_dir)
    return run_reports(spark, cleaned, out_dir)


def analysis_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report run into a fresh folder below the shared folder."""
    return analysis_report_run(spark, data_dir)
