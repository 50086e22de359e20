"""Laws the analyses obey, and properties of their physical plans."""

import inspect
import re

import pytest
from pyspark.sql import functions as F

from leadflow.operators import cleaning, engagement, funnel, opportunity, quality, reasons
from leadflow.plans import jobs
from leadflow.sources.tables import read_raw
from oracle import canonical


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return {n: read_raw(spark, odd_dir, n) for n in ["leads", "demos", "reasons", "assignments", "interactions"]}


def same(a, b):
    return canonical(a.collect()) == canonical(b.collect())


def test_duplicated_and_reordered_calls_change_no_distinct_result(tables):
    calls = tables["interactions"]
    noisy = calls.unionByName(calls).orderBy(F.rand(7))
    leads, demos, assignments = tables["leads"], tables["demos"], tables["assignments"]
    for build in [
        lambda i: funnel.funnel_counts(leads, demos, i),
        lambda i: funnel.funnel_reach(i, demos),
        lambda i: funnel.conversion_rate(leads, i),
        lambda i: funnel.conversions_per_cycle(assignments, i),
        lambda i: funnel.drop_rate_by_education(leads, i),
        lambda i: funnel.exit_stage_by(leads, demos, i),
        lambda i: engagement.contacted(i, "lead", "lead_introduction", "n"),
        lambda i: engagement.unreached(i, "awareness"),
        lambda i: opportunity.missed_followups(i),
    ]:
        assert same(build(calls), build(noisy))


def test_exit_stages_sum_to_distinct_leads(tables):
    leads = tables["leads"]
    per_education = funnel.exit_stage_by(leads, tables["demos"], tables["interactions"])
    pairs = leads.select("lead_id", "current_education").distinct().count()
    assert per_education.agg(F.sum("total_leads")).first()[0] == pairs


def test_reason_shares_sum_to_hundred(tables):
    shares = reasons.reason_share_by(tables["reasons"], tables["leads"], reasons.DEMO, "current_education")
    for row in shares.groupBy("current_education").agg(
        F.sum("percentage_contribution").alias("s"), F.count("*").alias("k")
    ).collect():
        assert abs(row.s - 100) <= 0.005 * row.k + 1e-9


def test_drop_rates_can_be_negative(spark):
    counts = spark.createDataFrame([(10, 3, 5, 6)], "total_leads long, awareness_leads long, "
                                   "consideration_leads long, conversion_leads long")
    rates = funnel.drop_rates(counts).first()
    assert rates.awareness_to_consideration_drop_rate == -66.67
    assert rates.consideration_to_conversion_drop_rate == -20.0


# Jobs that read only and must stay on the JVM (no Python in the plan).
READ_ONLY_JOBS = [
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and name not in {"orphan_rows", "invalid_rows", "table_append", "lead_conversion_score"}
]


# Jobs whose last step needs Python, on rows that were added up before: per attribute, cycle or distinct text.
PYTHON_ON_TOTALS = {"conversion_hypothesis_tests", "cycle_conversion_intervals", "reason_spelling_groups"}


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plans_have_no_python_udf(spark, odd_dir, name):
    plan = getattr(jobs, name)(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    if name in PYTHON_ON_TOTALS:
        below = re.split("EvalPython|FlatMapGroupsInPandas", plan)[1:]
        assert below and all("HashAggregate" in part.split("FileScan")[0] for part in below)
    else:
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["stage_transitions", "conversion_probability_by_stage"])
def test_chunked_ordering_shuffles_the_call_log_once(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    lines = final.splitlines()
    chunk_shuffles = [ln for ln in lines if "Exchange hashpartitioning(lead_id" in ln and "_bucket" in ln]
    assert len(chunk_shuffles) == 2
    assert sum("ReusedExchange" in ln for ln in chunk_shuffles) == 1


def test_watch_bands_and_assignment_paths_partition_their_leads(tables):
    bands = engagement.conversion_by_watch_band(tables["demos"], tables["interactions"])
    viewers = tables["demos"].select("lead_id").distinct().count()
    assert bands.agg(F.sum("viewers")).first()[0] == viewers
    paths = funnel.reassignment_outcome(tables["assignments"], tables["interactions"])
    assigned = tables["assignments"].select("lead_id").distinct().count()
    assert paths.agg(F.sum("leads")).first()[0] == assigned
    converted = funnel.converted_leads(tables["interactions"]).join(
        tables["assignments"].select("lead_id").distinct(), "lead_id"
    ).count()
    assert paths.agg(F.sum("converted_leads")).first()[0] == converted


def test_duplicated_calls_change_no_band_or_path(tables):
    calls = tables["interactions"]
    noisy = calls.unionByName(calls).orderBy(F.rand(11))
    assert same(engagement.conversion_by_watch_band(tables["demos"], calls),
                engagement.conversion_by_watch_band(tables["demos"], noisy))
    assert same(funnel.reassignment_outcome(tables["assignments"], calls),
                funnel.reassignment_outcome(tables["assignments"], noisy))


def test_group_means_are_worked_out_once(tables):
    """The imputed rows carry the fetched means; nothing is left to aggregate when they are read."""
    for df in (cleaning.impute_watch(tables["demos"]), cleaning.impute_watch(tables["demos"].where("false"))):
        assert "Aggregate" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_imputation_and_quarantine_never_shuffle_the_rows_when_ids_are_few(spark, tables):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        imputed = cleaning.impute_watch(tables["demos"])
        quarantined = quality.orphan_quarantine(tables)["interactions"]
        for df in (imputed, quarantined):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan.split("BroadcastExchange")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
