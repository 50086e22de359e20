"""A 360-lead funnel built from published totals reproduces the headline figures.

All rows here are made up for the test: four cohorts of leads (left before
the demo, left at consideration, left at conversion, converted) with demo
views, drop-out answers, cycle assignments and calls chosen so that the
counts match the totals the funnel analysis is known for.
"""

import pytest
from pyspark.sql import functions as F

from leadflow.operators import cleaning, cycles, engagement, funnel, opportunity, profiling, reasons, volumes
from leadflow.schemas import ASSIGNMENTS, DEMOS, INTERACTIONS, LEADS, REASONS

COHORTS = [("before_demo", 166), ("at_consideration", 79), ("at_conversion", 51), ("converted", 64)]
# Converted leads per cycle 1-4 and all leads per cycle 1-4.
CONVERTED_PER_CYCLE = [19, 3, 37, 5]
LEADS_PER_CYCLE = [94, 91, 87, 88]
# Leads per education group: (B.Tech, job seekers, others), overall, converted and before the demo.
EDUCATION_TOTAL = (139, 117, 104)
EDUCATION_CONVERTED = (26, 19, 19)
EDUCATION_BEFORE_DEMO = (69, 48, 49)
EDUCATION_VALUES = ("B.Tech", "Looking for Job", "Degree")
# Drop-out answers used by the fixture.
AFFORD = "Can't afford"
OFFLINE = "Wants offline classes"
DOMAIN = "Student not interested in domain"
NO_TIME = "No time for student"
FINAL_YEAR = "Will join in final year"


def split(counts, values):
    out = []
    for n, v in zip(counts, values):
        out += [v] * n
    return out


@pytest.fixture(scope="module")
def funnel_tables(spark):
    cohort = split([n for _, n in COHORTS], [c for c, _ in COHORTS])
    ids = [f"USR{i + 1}" for i in range(360)]
    # Education: before-demo and converted cohorts take their own split, the middle cohorts the rest.
    middle = tuple(t - c - b for t, c, b in zip(EDUCATION_TOTAL, EDUCATION_CONVERTED, EDUCATION_BEFORE_DEMO))
    education = (
        split(EDUCATION_BEFORE_DEMO, EDUCATION_VALUES)
        + split(middle, EDUCATION_VALUES)
        + split(EDUCATION_CONVERTED, EDUCATION_VALUES)
    )
    leads = spark.createDataFrame(
        [(i, 20, "MALE", "Hyderabad", e, "Business", "SEO") for i, e in zip(ids, education)], LEADS
    )
    demos = spark.createDataFrame(
        [(i, "1/20/2022", "English", 50) for i, c in zip(ids, cohort) if c != "before_demo"], DEMOS
    )
    # Pre-demo answers per education, in the order the before-demo leads are listed (B.Tech,
    # job seekers, others); one B.Tech lead and one job seeker gave no answer.
    demo_reasons = {
        "B.Tech": split([15, 1, 16, 19, 9, 8], [AFFORD, "Cannot afford", OFFLINE, DOMAIN, NO_TIME, FINAL_YEAR]),
        "Looking for Job": split([23, 3, 19, 2], [AFFORD, "Cannot afford", OFFLINE, DOMAIN]),
        "Degree": split([6, 21, 22], [AFFORD, OFFLINE, DOMAIN]),
    }
    # After-demo answers of the consideration cohort: its B.Tech leads, then its job seekers.
    consider_reasons = (
        split([14, 9, 21], [AFFORD, DOMAIN, OFFLINE])
        + split([16, 10, 9], [AFFORD, OFFLINE, NO_TIME])
    )
    convert_reasons = split([21, 30], [AFFORD, NO_TIME])
    reason_rows = []
    for e, answers in demo_reasons.items():
        before = [i for i, c, ed in zip(ids, cohort, education) if c == "before_demo" and ed == e]
        reason_rows += [(i, r, None, None) for i, r in zip(before, answers)]
    at_consideration = [i for i, c in zip(ids, cohort) if c == "at_consideration"]
    reason_rows += [(i, None, r, None) for i, r in zip(at_consideration, consider_reasons)]
    reason_rows += [(i, None, None, r) for i, r in zip([i for i, c in zip(ids, cohort) if c == "at_conversion"],
                                                        convert_reasons)]
    reasons_df = spark.createDataFrame(reason_rows, REASONS)
    converted = [i for i, c in zip(ids, cohort) if c == "converted"]
    others = [i for i, c in zip(ids, cohort) if c != "converted"]
    others_per_cycle = [t - c for t, c in zip(LEADS_PER_CYCLE, CONVERTED_PER_CYCLE)]
    cycle_of = {i: c for i, c in zip(converted, split(CONVERTED_PER_CYCLE, [1, 2, 3, 4]))}
    cycle_of.update({i: c for i, c in zip(others, split(others_per_cycle, [1, 2, 3, 4]))})
    dates = {1: "1/1/2022", 2: "1/8/2022", 3: "1/15/2022", 4: "2/19/2022"}
    assignments = spark.createDataFrame(
        [("SNR501MG", "JNR1001MG", dates[c], c, i) for i, c in cycle_of.items()], ASSIGNMENTS
    )
    path = {
        "before_demo": [("lead", "lead_introduction")],
        "at_consideration": [("lead", "lead_introduction"), ("awareness", "post_demo_followup")],
        "at_conversion": [("lead", "lead_introduction"), ("awareness", "post_demo_followup"),
                          ("consideration", "interested_for_conversion")],
        "converted": [("lead", "lead_introduction"), ("awareness", "post_demo_followup"),
                      ("consideration", "interested_for_conversion"), ("conversion", "successful_conversion")],
    }
    # Of the 329 called leads, the first 8 were never booked for a demo; 30 leads of the consideration
    # cohort got a follow-up towards consideration; the first lead of the conversion cohort was not
    # reached with its interest call but was followed up; the next 13 were never followed up.
    n_before_called, n_not_booked, n_to_consider, n_missed = 135, 8, 30, 13
    to_consider = set([i for i, c in zip(ids, cohort) if c == "at_consideration"][:n_to_consider])
    at_conversion = [i for i, c in zip(ids, cohort) if c == "at_conversion"]
    interest_missed, never_followed = at_conversion[0], set(at_conversion[1:1 + n_missed])
    calls = []
    for k, (i, c) in enumerate(zip(ids, cohort)):
        if c == "before_demo" and k >= n_before_called:
            continue
        for stage, reason in path[c]:
            status = "unsuccessful" if (i, reason) == (interest_missed, "interested_for_conversion") else "successful"
            calls.append((len(calls) + 1, i, stage, "1/25/2022", status, reason, None))
            if reason == "lead_introduction" and k >= n_not_booked:
                calls.append((len(calls) + 1, i, "lead", "1/25/2022", "successful", "demo_schedule", None))
            if reason == "post_demo_followup" and i in to_consider:
                calls.append((len(calls) + 1, i, "awareness", "1/25/2022", "successful",
                              "followup_for_consideration", None))
            if reason == "interested_for_conversion" and i not in never_followed:
                calls.append((len(calls) + 1, i, "consideration", "1/25/2022", "successful",
                              "followup_for_conversion", None))
    interactions = spark.createDataFrame(calls, INTERACTIONS).withColumn(
        "logged_at", F.timestamp_seconds(F.col("call_id"))
    )
    return leads, demos, reasons_df, assignments, interactions


def test_headline_funnel(funnel_tables):
    leads, demos, _, _, calls = funnel_tables
    row = funnel.funnel_summary(leads, demos, calls).first()
    assert (row.total_leads, row.awareness_leads, row.consideration_leads, row.conversion_leads) == (360, 194, 115, 64)
    assert (row.lead_to_awareness_drop_rate, row.awareness_to_consideration_drop_rate,
            row.consideration_to_conversion_drop_rate) == (46.11, 40.72, 44.35)
    assert row.conversion_rate == 17.78


def test_reach_funnel_and_contacts(funnel_tables):
    _, demos, _, _, calls = funnel_tables
    reach = funnel.funnel_reach(calls, demos).first()
    assert tuple(reach) == (329, 194, 115, 64)
    assert engagement.contacted(calls, "lead", "lead_introduction", "n").first().n == 329


def test_cycles(funnel_tables):
    _, _, _, assignments, calls = funnel_tables
    per_cycle = {r.cycle: r.total_leads for r in funnel.conversions_per_cycle(assignments, calls).collect()}
    assert per_cycle == {1: 19, 2: 3, 3: 37, 4: 5}
    totals = {r.cycle: r.total_leads for r in volumes.rows_by(assignments, "cycle", dropna=False).collect()}
    assert totals == {1: 94, 2: 91, 3: 87, 4: 88}


def test_drop_rate_by_education(funnel_tables):
    leads, _, _, _, calls = funnel_tables
    rates = {r.education_group: r.drop_rate for r in funnel.drop_rate_by_education(leads, calls).collect()}
    assert rates == {"B.Tech": 81.29, "Job Seekers": 83.76, "Others": 81.73}


def test_dropped_before_demo_and_exit_stages(funnel_tables):
    leads, demos, _, _, calls = funnel_tables
    assert opportunity.dropped_before_demo(leads, demos).first()[0] == 166
    exits = {(r.current_education, r.drop_stage): r.total_leads
             for r in funnel.exit_stage_by(leads, demos, calls).collect()}
    assert exits[("B.Tech", "Dropped at Demo Stage")] == 69
    assert exits[("Looking for Job", "Dropped at Demo Stage")] == 48
    assert sum(v for (_, s), v in exits.items() if s == "Converted") == 64


def test_affordability_needs_the_spelling_merge(funnel_tables):
    leads, demos, reasons_df, _, calls = funnel_tables
    assert reasons.recoverable_by_reason(reasons_df).first()[0] == 95
    assert reasons.recoverable_by_reason(cleaning.merge_reason_spellings(reasons_df)).first()[0] == 99
    sizing = opportunity.recovery_sizing(leads, demos, reasons_df, calls).first()
    assert (sizing.affordability_raw, sizing.affordability_merged) == (95, 99)
    demo_counts = {r[0]: r[1] for r in reasons.reason_counts(reasons_df, reasons.DEMO).collect()}
    assert demo_counts["Wants offline classes"] == 56 and demo_counts["Can't afford"] == 44
    merged = {r[0]: r[1] for r in reasons.reason_counts(cleaning.merge_reason_spellings(reasons_df),
                                                       reasons.DEMO).collect()}
    assert merged["Can't afford"] == 48


def test_headline_recovery_projection(funnel_tables):
    leads, _, reasons_df, _, calls = funnel_tables
    rows = {r.lever: r for r in opportunity.recovery_projection(leads, reasons_df, calls).collect()}
    headline = rows["pricing_before_demo"]
    assert (headline.recoverable_leads, headline.projected_conversions, headline.current_conversions) == (48, 14, 64)
    assert headline.uplift_pct == 21.88


def test_days_between_cycles(funnel_tables):
    _, _, _, assignments, _ = funnel_tables
    gaps = [r.days_diff for r in cycles.cycle_gaps(assignments).orderBy("cycle").collect()]
    assert gaps == [None, 7, 7, 35]
    unique_gaps = [r.days_difference for r in cycles.assignment_date_gaps(assignments).orderBy("assigned_date").collect()]
    assert unique_gaps == [None, 7, 7, 35]


def test_reasons_by_education(funnel_tables):
    leads, _, reasons_df, _, _ = funnel_tables
    merged = cleaning.merge_reason_spellings(reasons_df)

    def by_education(frame, column):
        return {(r.current_education, r[column]): r.total_leads
                for r in reasons.reasons_by(frame, leads, column, "current_education").collect()}

    demo_raw, demo = by_education(reasons_df, reasons.DEMO), by_education(merged, reasons.DEMO)
    assert demo_raw[("Looking for Job", AFFORD)] == 23 and demo[("Looking for Job", AFFORD)] == 26
    assert demo[("B.Tech", DOMAIN)] == 19
    consider = by_education(merged, reasons.CONSIDER)
    assert (consider[("Looking for Job", AFFORD)], consider[("Looking for Job", OFFLINE)],
            consider[("B.Tech", DOMAIN)]) == (16, 10, 9)


def test_leading_pre_demo_reason_shares(funnel_tables):
    leads, _, reasons_df, _, _ = funnel_tables
    shares = reasons.reason_share_by(cleaning.merge_reason_spellings(reasons_df), leads, reasons.DEMO,
                                     "current_education")
    top = {}
    for r in shares.collect():
        top.setdefault(r.current_education, []).append(r.percentage_contribution)
    assert [round(p) for p in sorted(top["Looking for Job"], reverse=True)[:2]] == [55, 40]
    assert [round(p) for p in sorted(top["B.Tech"], reverse=True)[:3]] == [28, 24, 24]


def test_sales_contacts_at_each_step(funnel_tables):
    _, _, _, _, calls = funnel_tables

    def reached(stage, reason):
        return engagement.contacted(calls, stage, reason, "n").first().n

    assert reached("lead", "lead_introduction") == 329
    assert reached("lead", "demo_schedule") == 321
    assert reached("awareness", "post_demo_followup") == 194
    assert reached("awareness", "followup_for_consideration") == 30
    assert reached("consideration", "interested_for_conversion") == 114
    assert reached("consideration", "followup_for_conversion") == 102
    assert opportunity.missed_followups(calls).first().missed_followups == 13
    assert engagement.unreached(calls, "consideration").count() == 0


def test_table_shapes_and_reason_nulls(funnel_tables):
    leads, demos, reasons_df, assignments, _ = funnel_tables
    tables = {"leads": leads, "demos": demos, "reasons": reasons_df, "assignments": assignments}
    rows = {r.table_name: r.n_rows for r in profiling.profile_shape(tables).collect()}
    assert rows == {"leads": 360, "demos": 194, "reasons": 294, "assignments": 360}
    nulls = {r.column_name: r.n_null for r in profiling.null_counts("reasons", reasons_df).collect()}
    assert (nulls[reasons.DEMO], nulls[reasons.CONSIDER], nulls[reasons.CONVERT]) == (130, 215, 243)
