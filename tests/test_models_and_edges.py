"""Queries checked against brute force, bounds or held-out data, and edge cases on hand-made rows."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadflow.functions.metrics import pct
from leadflow.operators import calls, engagement, funnel, opportunity, profiling, quality
from leadflow.operators.cleaning import impute_group_mean, impute_watch, parse_dates
from leadflow.plans import jobs
from leadflow.schemas import ASSIGNMENTS, DEMOS, INTERACTIONS, LEADS
from leadflow.sources.tables import read_raw
from oracle import assert_same

STAGES = ["lead", "awareness", "consideration", "conversion"]


def call_rows(spark, data_dir):
    return read_raw(spark, data_dir, "interactions").toPandas()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_describe_numeric_bracket_path_matches_sql(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    tables = {n: read_raw(spark, data_dir, n) for n in ["leads", "demos", "reasons", "assignments", "interactions"]}
    # A tiny threshold forces the sketch-bracket path on every column.
    assert_same(profiling.describe_numeric(tables, exact_below=10), data_dir, profiling.DESCRIBE_NUMERIC_SQL)
    assert_same(profiling.box_stats(tables["demos"], exact_below=10), data_dir, profiling.BOX_STATS_SQL)


@pytest.mark.parametrize("days", [[7, 7, 8], [0, 1, 2, 3, 3, 3, 5], *([i, 40 * i % 365, 7 * i % 365, 3, 3, i, 200][:3 + i % 5] for i in range(1, 12))])
def test_mean_date_is_exact(spark, days):
    """Three dates with the mean 2022-01-08 08:00:00, and others that don't divide evenly."""
    texts = [f"{d.month}/{d.day}/{d.year}" for d in (dt.date(2022, 1, 1) + dt.timedelta(days=n) for n in days)]
    row = profiling.describe_dates(spark.createDataFrame([("L", t, None, None) for t in texts], DEMOS)).first()
    assert row["mean"] == dt.datetime(2022, 1, 1) + dt.timedelta(microseconds=sum(days) * 86_400_000_000 // len(days))


def test_describe_dates_matches_pandas(spark, odd_dir):
    demos = read_raw(spark, odd_dir, "demos")
    row = jobs.describe_dates(spark, odd_dir).first()
    dates = parse_dates(demos, ["demo_watched_date"]).toPandas()["demo_watched_date"].dropna()
    s = np.sort(np.array([np.datetime64(d, "us") for d in dates]))
    days = (s - np.datetime64("1970-01-01", "us")).astype("int64") / 86_400_000_000
    assert row.n == len(s)
    for name, q in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75)]:
        expected = np.datetime64("1970-01-01", "us") + np.timedelta64(int(np.floor(np.quantile(days, q) * 86_400_000_000)), "us")
        assert np.datetime64(getattr(row, name), "us") == expected
    mean = np.datetime64("1970-01-01", "us") + np.timedelta64(int(np.floor(days.mean() * 86_400_000_000)), "us")
    assert abs(np.datetime64(row.mean, "us") - mean) <= np.timedelta64(1, "us")


def brute_transitions(pdf):
    calls_ = pdf[pdf["lead_stage"].isin(STAGES)].drop_duplicates("call_id")
    counts = Counter()
    for _, g in calls_.sort_values(["logged_at", "call_id"]).groupby("lead_id"):
        seq = list(g["lead_stage"])
        if "conversion" in seq:
            seq = seq[: seq.index("conversion") + 1]
        for a, b in zip(seq, seq[1:]):
            counts[(a, b)] += 1
        if seq[-1] != "conversion":
            counts[(seq[-1], "exit")] += 1
    return counts


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_conversion_probability_matches_linear_solve(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    counts = brute_transitions(call_rows(spark, data_dir))
    transient = ["lead", "awareness", "consideration"]
    out = {s: sum(v for (a, _), v in counts.items() if a == s) for s in transient}
    q = np.array([[counts[(s, t)] / out[s] if out[s] else 0 for t in transient] for s in transient])
    r = np.array([counts[(s, "conversion")] / out[s] if out[s] else 0 for s in transient])
    p = np.linalg.solve(np.eye(3) - q, r)
    got = {row.lead_stage: row.p_convert for row in jobs.conversion_probability_by_stage(spark, data_dir).collect()}
    assert set(got) == {s for s in transient if out[s]}
    for i, s in enumerate(transient):
        if out[s]:
            assert got[s] == pytest.approx(p[i], abs=1e-9)


def test_stage_transitions_match_brute_force(spark, odd_dir):
    pdf = call_rows(spark, odd_dir).drop_duplicates("call_id")
    expected = Counter()
    for _, g in pdf.sort_values(["logged_at", "call_id"]).groupby("lead_id"):
        seq = [None if isinstance(x, float) else x for x in g["lead_stage"]]
        for a, b in zip(seq, seq[1:]):
            expected[(a, b)] += 1
    got = {(r.from_stage, r.to_stage): r.n_transitions for r in jobs.stage_transitions(spark, odd_dir).collect()}
    assert got == dict(expected)


def test_next_call_crosses_bucket_boundaries(spark):
    # Made-up calls of one lead spread over several hours, and a second lead.
    rows = [(i, "A", f"s{i}", i * 1800) for i in range(12)] + [(100, "B", "x", 0), (101, "B", "y", 0)]
    df = spark.createDataFrame(rows, "call_id long, lead_id string, lead_stage string, t long").withColumn(
        "logged_at", F.timestamp_seconds("t")
    )
    got = {r.call_id: (r.next.lead_stage if r.next else None)
           for r in calls.with_next_call(df, ["lead_stage"]).collect()}
    assert got == {**{i: f"s{i + 1}" for i in range(11)}, 11: None, 100: "y", 101: None}


def test_lead_journey_is_complete_and_ordered(spark, odd_dir):
    pdf = call_rows(spark, odd_dir).drop_duplicates("call_id")
    journeys = {r.lead_id: r for r in jobs.lead_journey(spark, odd_dir).collect()}
    assert len(journeys) == pdf["lead_id"].nunique()
    for lead, g in pdf.groupby("lead_id"):
        expected = list(g.sort_values(["logged_at", "call_id"])["call_id"])
        assert [c.call_id for c in journeys[lead].journey] == expected
        assert journeys[lead].n_calls == len(expected)


def test_calls_histogram_law(spark, odd_dir):
    hist = jobs.calls_per_lead_histogram(spark, odd_dir).collect()
    n_calls = read_raw(spark, odd_dir, "interactions").select("call_id").distinct().count()
    assert sum(r.n_calls * r.n_leads for r in hist) == n_calls


def test_approx_distinct_within_bound(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = dict(
        read_raw(spark, data_dir, "interactions").where("lead_stage IS NOT NULL")
        .groupBy("lead_stage").agg(F.count_distinct("lead_id")).collect()
    )
    for r in jobs.approx_distinct_leads_by_stage(spark, data_dir).collect():
        assert abs(r.n_leads_estimate - exact[r.lead_stage]) <= 0.05 * exact[r.lead_stage]


def rank_ok(values, v, q):
    """True when v occurs at a 1-based position within 0.01*n of ceil(q*n)."""
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    positions = [i + 1 for i, x in enumerate(s) if x == v]
    return any(abs(p - target) <= 0.01 * n for p in positions)


def test_approx_watch_quantiles_rank_bound(spark, odd_dir):
    pdf = read_raw(spark, odd_dir, "demos").toPandas().dropna(subset=["watched_percentage"])
    groups = defaultdict(list)
    for lang, v in zip(pdf["language"], pdf["watched_percentage"]):
        groups[None if not isinstance(lang, str) else lang].append(int(v))
    rows = jobs.approx_watch_quantiles(spark, odd_dir).collect()
    assert {r.language for r in rows} == set(groups)
    for r in rows:
        vals = groups[r.language]
        assert r.n == len(vals)
        assert r.p25 <= r.p50 <= r.p75 <= r.p90
        for name, q in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)]:
            assert rank_ok(vals, getattr(r, name), q)


def test_top_called_leads_lists_the_house_lead_first(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = jobs.top_called_leads(spark, data_dir).collect()
    exact = read_raw(spark, data_dir, "interactions").groupBy("lead_id").count().orderBy(F.desc("count")).first()
    assert len(rows) == 20
    assert rows[0].lead_id == exact.lead_id and rows[0].n_calls_estimate == exact["count"]


def test_lead_score_beats_chance_on_held_out_leads(spark, data_root):
    scored = jobs.lead_conversion_score(spark, f"{data_root}/sf0.01")
    held = scored.where("split = 'holdout'").select("conversion_score", "converted").toPandas()
    assert scored.count() == read_raw(spark, f"{data_root}/sf0.01", "leads").select("lead_id").distinct().count()
    pos = held[held["converted"]]["conversion_score"].to_numpy()
    neg = held[~held["converted"]]["conversion_score"].to_numpy()
    auc = (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()
    assert auc > 0.6


def test_recovery_projection_rows(spark, odd_dir):
    rows = {r.lever: r for r in jobs.recovery_projection(spark, odd_dir).collect()}
    assert set(rows) == {"pricing", "followup", "combined", "pricing_before_demo"}
    assert rows["pricing_before_demo"].recoverable_leads <= rows["pricing"].recoverable_leads
    assert rows["combined"].recoverable_leads <= rows["pricing"].recoverable_leads + rows["followup"].recoverable_leads
    assert rows["combined"].recoverable_leads >= max(rows["pricing"].recoverable_leads, rows["followup"].recoverable_leads)


# Edge cases on hand-made rows -------------------------------------------------------------

def test_pct_rounds_exactly(spark):
    df = spark.createDataFrame([(23, 4000), (1, 0), (-1, 8), (2, 3)], "a long, b long")
    got = [r.p for r in df.select(pct(F.col("a"), F.col("b")).alias("p")).collect()]
    assert got == [0.58, None, -12.5, 66.67]


def test_impute_keeps_exact_hundred_and_nulls_donorless(spark):
    # Made-up demo rows for the test.
    demos = spark.createDataFrame(
        [("A", "1/1/2022", "English", 40), ("B", "1/1/2022", "English", 100), ("C", "1/1/2022", "English", 510),
         ("D", "1/1/2022", "Tamil", 300), ("E", "1/1/2022", None, 200), ("F", "1/1/2022", "English", None)],
        DEMOS,
    )
    got = {r.lead_id: r.watched_percentage for r in impute_watch(demos).collect()}
    assert got == {"A": 40, "B": 100, "C": 40, "D": None, "E": None, "F": None}


def test_funnel_edge_cases(spark):
    # Made-up leads, demos and calls for the test.
    leads = spark.createDataFrame(
        [("L1", 20, "MALE", "X", "B.Tech", "p", "SEO"), ("L2", 21, "MALE", "X", "b.tech", "p", "seo")], LEADS
    )
    demos = spark.createDataFrame([("L3", "1/1/2022", "English", 50)], DEMOS)
    rows = [
        (1, "L1", "conversion", "1/2/2022", "successful", "successful_conversion"),
        (2, "L2", "consideration", "1/2/2022", "unsuccessful", "interested_for_conversion"),
        (3, None, "consideration", "1/2/2022", "successful", "followup_for_conversion"),
        (4, "L9", "lead", "1/2/2022", None, "lead_introduction"),
    ]
    calls_ = spark.createDataFrame([(*r, None) for r in rows], INTERACTIONS)
    exits = {(r.current_education, r.drop_stage) for r in funnel.exit_stage_by(leads, demos, calls_).collect()}
    assert exits == {("B.Tech", "Dropped at Demo Stage"), ("b.tech", "Dropped at Demo Stage")}
    counts = funnel.funnel_counts(leads, demos, calls_).first()
    assert (counts.total_leads, counts.awareness_leads, counts.consideration_leads, counts.conversion_leads) == (2, 1, 1, 1)
    rates = funnel.drop_rates(funnel.funnel_counts(leads, demos, calls_)).first()
    assert rates.awareness_to_consideration_drop_rate == 0.0
    assert opportunity.missed_followups(calls_).first().missed_followups == 1
    reach = funnel.funnel_reach(calls_, demos).first()
    assert reach.total_leads_at_awareness == 0 and reach.total_leads_at_conversion == 1
    by_edu = {r.education_group: r for r in funnel.drop_rate_by_education(leads, calls_).collect()}
    assert by_edu["B.Tech"].converted_leads == 1 and by_edu["Others"].drop_rate == 100.0


def test_invalid_dates_are_null_in_lenient_parse(spark):
    df = spark.createDataFrame(
        [("A", t, "English", 1) for t in ["1/4/2022", "2/30/2022", "01/04/2022 ", "2022-01-04", None]], DEMOS
    )
    got = [r.demo_watched_date for r in parse_dates(df, ["demo_watched_date"]).collect()]
    assert [str(g) if g else None for g in got] == ["2022-01-04", None, None, None, None]


def test_approx_time_to_convert_median_rank_bound(spark, odd_dir):
    from leadflow.functions.dates import parse_date_text

    a = read_raw(spark, odd_dir, "assignments").where("cycle IS NOT NULL").select(
        "cycle", "lead_id", parse_date_text(F.col("assigned_date")).alias("d")).where("d IS NOT NULL")
    starts = a.groupBy("cycle", "lead_id").agg(F.min("d").alias("s"))
    ends = (read_raw(spark, odd_dir, "interactions").where("lead_stage = 'conversion'")
            .select("lead_id", parse_date_text(F.col("call_done_date")).alias("e")).where("e IS NOT NULL")
            .groupBy("lead_id").agg(F.min("e").alias("e")))
    days = starts.join(ends, "lead_id").select("cycle", F.datediff("e", "s").alias("x")).toPandas()
    rows = jobs.approx_time_to_convert_median(spark, odd_dir).collect()
    assert {r.cycle for r in rows} == set(days["cycle"])
    for r in rows:
        vals = list(days[days["cycle"] == r.cycle]["x"])
        assert r.n_converted == len(vals)
        assert rank_ok(vals, r.median_days, 0.5)


def test_stage_dwell_time_against_pandas(spark, odd_dir):
    from leadflow.functions.dates import parse_date_text

    calls_ = read_raw(spark, odd_dir, "interactions").select(
        "lead_id", "lead_stage", parse_date_text(F.col("call_done_date")).alias("d")
    ).where("d IS NOT NULL AND lead_stage IS NOT NULL").toPandas()
    firsts = calls_.groupby(["lead_id", "lead_stage"])["d"].min().unstack()
    rows = {r.stage_pair: r for r in jobs.stage_dwell_time(spark, odd_dir).collect()}
    for a, b in zip(STAGES, STAGES[1:]):
        both = firsts[[a, b]].dropna()
        days = [(y - x).days for x, y in zip(both[a], both[b])]
        r = rows[f"{a}->{b}"]
        assert r.n_leads == len(days)
        assert r.mean_days == pytest.approx(np.mean(days))
        assert rank_ok(days, r.median_days, 0.5)


@pytest.mark.parametrize("exact_below", [10, 100_000])
def test_exact_quantiles_with_heavy_ties_match_numpy(spark, exact_below):
    # Made-up values: one value repeated thousands of times, a few others, and a
    # second group with a single value, so brackets fall inside runs of ties.
    rng = np.random.default_rng(3)
    heavy = [21.0] * 4000 + [float(x) for x in rng.integers(15, 27, 900)] + [211.0, -1.0]
    rows = [("a", x) for x in heavy] + [("b", 5.0)] + [("a", None)]
    frame = spark.createDataFrame(rows, "g string, v double")
    qs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = profiling.exact_quantiles(frame, ["g"], qs, exact_below)
    assert got[("a",)] == pytest.approx(list(np.quantile(np.array(heavy), qs)))
    assert got[("b",)] == pytest.approx([5.0] * len(qs))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_imputation_broadcast_and_salted_joins_agree(spark, data_root, which):
    demos = read_raw(spark, f"{data_root}/{which}", "demos")
    wp = F.col("watched_percentage")

    def run(broadcast_groups):
        out = impute_group_mean(demos, "watched_percentage", "language", wp < 100, wp > 100,
                                broadcast_groups=broadcast_groups)
        return Counter(tuple(r) for r in out.collect())

    assert run(0) == run(100_000)


@pytest.mark.parametrize("broadcast_ids", [0, 100_000])
def test_orphan_quarantine_matches_brute_force(spark, odd_dir, broadcast_ids):
    tables = {n: read_raw(spark, odd_dir, n) for n in ["leads", *quality.CHILD_TABLES]}
    known = {r.lead_id for r in tables["leads"].select("lead_id").collect()}
    got = quality.orphan_quarantine(tables, broadcast_ids=broadcast_ids)
    for t in quality.CHILD_TABLES:
        expected = Counter(tuple(r) for r in tables[t].collect() if r.lead_id is None or r.lead_id not in known)
        assert got[t].columns == tables[t].columns
        assert Counter(tuple(r) for r in got[t].collect()) == expected


def test_reassignment_paths_on_hand_made_rows(spark):
    # Made-up assignments: copies, a null cycle, a reassignment to the same and to a new junior.
    assignments = spark.createDataFrame([
        ("SNR1", "JNR1", "1/1/2022", 1, "A"), ("SNR1", "JNR1", "1/1/2022", 1, "A"),
        ("SNR1", "JNR1", "1/1/2022", None, "B"), ("SNR1", "JNR1", "1/8/2022", 2, "B"),
        ("SNR1", "JNR1", "1/1/2022", 1, "C"), ("SNR1", "JNR1", "1/8/2022", 2, "C"),
        ("SNR1", "JNR1", "1/1/2022", 1, "D"), ("SNR2", "JNR2", "1/8/2022", 2, "D"),
    ], ASSIGNMENTS)
    calls = spark.createDataFrame([
        (1, "C", "conversion", "1/9/2022", "successful", "successful_conversion", None),
        (2, "D", "lead", "1/9/2022", "successful", "lead_introduction", None),
        (3, "Z", "conversion", "1/9/2022", "successful", "successful_conversion", None),
    ], INTERACTIONS)
    rows = {r.assignment_path: (r.leads, r.converted_leads, r.conversion_rate)
            for r in funnel.reassignment_outcome(assignments, calls).collect()}
    assert rows == {
        "single_cycle": (2, 0, 0.0),
        "reassigned_same_manager": (1, 1, 100.0),
        "reassigned_new_manager": (1, 0, 0.0),
    }


def test_watch_bands_on_hand_made_rows(spark):
    # Made-up demo views: a typo above 100 next to a valid view, only a typo, a null, exactly 100,
    # and a lead that watched twice (its best view decides).
    demos = spark.createDataFrame([
        ("A", "1/2/2022", "English", 510), ("A", "1/3/2022", "English", 30),
        ("B", "1/2/2022", "Hindi", 233), ("C", "1/2/2022", None, None),
        ("D", "1/2/2022", "Tamil", 100), ("E", "1/2/2022", "Telugu", 10), ("E", "1/9/2022", "Telugu", 80),
    ], DEMOS)
    calls = spark.createDataFrame([
        (1, "E", "conversion", "1/9/2022", "successful", "successful_conversion", None),
        (2, "B", "conversion", "1/9/2022", "unsuccessful", "payment_pending", None),
        (3, "Q", "conversion", "1/9/2022", "successful", "successful_conversion", None),
    ], INTERACTIONS)
    rows = {r.watch_band: (r.viewers, r.converted_leads, r.conversion_rate)
            for r in engagement.conversion_by_watch_band(demos, calls).collect()}
    assert rows == {
        "25-49": (1, 0, 0.0),
        "unknown": (2, 1, 50.0),
        "100": (1, 0, 0.0),
        "75-99": (1, 1, 100.0),
    }
