"""Runnable analyses: each function takes a session and the folder of raw tables.

Every job reads the raw Parquet tables it needs from ``data_dir`` with
their declared schemas and returns a DataFrame.  Some count groups, find
quantiles or store steps while the frame is being built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.config import new_run_dir
from leadflow.operators import (
    bursts,
    call_paths,
    calls,
    cleaning,
    conversion_curve,
    conversion_model,
    cycles,
    dashboard,
    engagement,
    funnel,
    hypotheses,
    managers,
    opportunity,
    profiling,
    quality,
    reason_groups,
    reasons,
    segments,
    volumes,
)
from leadflow.sources import catalog, committed
from leadflow.sources.tables import read_raw


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_raw(spark, data_dir, name)


def _stored(df: DataFrame, job: str) -> DataFrame:
    """Store a result in a fresh folder and return the stored rows."""
    unit = f"{new_run_dir(df.sparkSession, job)}/result"
    committed.write_once(df, unit)
    return committed.read_unit(df.sparkSession, unit)


# Volumes ---------------------------------------------------------------

def total_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead rows with a lead id, repeated ids counted each time."""
    return volumes.total_leads(_t(spark, data_dir, "leads"))


def leads_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead rows per acquisition channel."""
    return volumes.rows_by(_t(spark, data_dir, "leads"), "lead_gen_source")


def leads_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead rows per education level."""
    return volumes.rows_by(_t(spark, data_dir, "leads"), "current_education")


def leads_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead rows per gender."""
    return volumes.rows_by(_t(spark, data_dir, "leads"), "gender")


def leads_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead rows per age after the two hand repairs."""
    return volumes.leads_by_age(_t(spark, data_dir, "leads"))


def leads_per_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignment rows per cycle; a null cycle is its own group."""
    return volumes.rows_by(_t(spark, data_dir, "assignments"), "cycle", dropna=False)


def distinct_leads_per_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct leads per non-null assignment cycle."""
    return volumes.distinct_leads_by(_t(spark, data_dir, "assignments"), "cycle")


def mean_age_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plausible age per education level."""
    return volumes.mean_age_by_education(_t(spark, data_dir, "leads"))


def mean_watch_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean watched percentage below 100 per demo language."""
    return volumes.mean_watch_by_language(_t(spark, data_dir, "demos"))


# Cleaning views ----------------------------------------------------------

def valid_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead rows with an age of 25 or less."""
    return cleaning.in_range(_t(spark, data_dir, "leads"), "age", 25)


def age_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead rows with an age above 25."""
    return cleaning.out_of_range(_t(spark, data_dir, "leads"), "age", 25)


def valid_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demo rows with a watched percentage strictly below 100."""
    return cleaning.in_range(_t(spark, data_dir, "demos"), "watched_percentage", 100, inclusive=False)


def watch_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demo rows with a watched percentage above 100."""
    return cleaning.out_of_range(_t(spark, data_dir, "demos"), "watched_percentage", 100)


def replace_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads with the two hand-repaired ages replaced."""
    return cleaning.replace_values(_t(spark, data_dir, "leads"), "age", volumes.AGE_REPAIRS)


def replace_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demos with the two hand-repaired watched percentages replaced."""
    # Known typing errors in watched percentage and the values they stand for.
    return cleaning.replace_values(_t(spark, data_dir, "demos"), "watched_percentage", {510: 55, 233: 50})


def impute_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched percentages above 100 replaced by their language's rounded donor mean."""
    return cleaning.impute_watch(_t(spark, data_dir, "demos"))


def education_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads with the education group of the segment reports."""
    return cleaning.with_education_group(_t(spark, data_dir, "leads"))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demos with the date text parsed leniently."""
    return cleaning.parse_dates(_t(spark, data_dir, "demos"), ["demo_watched_date"])


def cycle_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (cycle, assignment date) pairs."""
    return cycles.cycle_calendar(_t(spark, data_dir, "assignments"))


def assignment_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between consecutive distinct assignment dates."""
    return cycles.assignment_date_gaps(_t(spark, data_dir, "assignments"))


def cycle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between consecutive (cycle, date) pairs."""
    return cycles.cycle_gaps(_t(spark, data_dir, "assignments"))


# Funnel ------------------------------------------------------------------

def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four independent stage counts."""
    return funnel.funnel_counts(*(_t(spark, data_dir, n) for n in ("leads", "demos", "interactions")))


def funnel_drop_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rate between adjacent stages of the four-count funnel."""
    return funnel.drop_rates(funnel_counts(spark, data_dir))


def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline funnel, stored for the dashboard."""
    return _stored(funnel.funnel_summary(*(_t(spark, data_dir, n) for n in ("leads", "demos", "interactions"))), "funnel_summary")


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted leads as a percentage of all leads."""
    return funnel.conversion_rate(_t(spark, data_dir, "leads"), _t(spark, data_dir, "interactions"))


def funnel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Called leads reaching each stage."""
    return funnel.funnel_reach(_t(spark, data_dir, "interactions"), _t(spark, data_dir, "demos"))


def conversions_per_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct converted leads per assignment cycle."""
    return funnel.conversions_per_cycle(_t(spark, data_dir, "assignments"), _t(spark, data_dir, "interactions"))


def drop_rate_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rate per education group."""
    return funnel.drop_rate_by_education(_t(spark, data_dir, "leads"), _t(spark, data_dir, "interactions"))


def drop_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rate per acquisition channel."""
    return funnel.drop_rate_by_source(_t(spark, data_dir, "leads"), _t(spark, data_dir, "interactions"))


def exit_stage_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage at which leads left the funnel, per education level."""
    return funnel.exit_stage_by(*(_t(spark, data_dir, n) for n in ("leads", "demos", "interactions")))


def funnel_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel per assignment cycle."""
    return funnel.funnel_by_cycle(*(_t(spark, data_dir, n) for n in ("assignments", "demos", "interactions")))


def conversion_by_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion per senior and junior sales manager."""
    return funnel.conversion_by_manager(_t(spark, data_dir, "assignments"), _t(spark, data_dir, "interactions"))


def education_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel figures and the commonest pre-demo reason per education group."""
    return funnel.education_scorecard(
        *(_t(spark, data_dir, n) for n in ("leads", "demos", "reasons", "interactions"))
    )


# Engagement ----------------------------------------------------------------

def _contacted(spark, data_dir, stage, reason, name):
    return engagement.contacted(_t(spark, data_dir, "interactions"), stage, reason, name)


def contacted_introduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads reached for an introduction call."""
    return _contacted(spark, data_dir, "lead", "lead_introduction", "total_leads_for_introduction")


def contacted_demo_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads successfully called to book a demo."""
    return _contacted(spark, data_dir, "lead", "demo_schedule", "total_demo_scheduled_leads")


def contacted_post_demo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads reached after the demo."""
    return _contacted(
        spark, data_dir, "awareness", "post_demo_followup", "total_contacted_leads_for_post_demo_follow_up"
    )


def contacted_to_consider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads reached with a follow-up towards consideration."""
    return _contacted(
        spark, data_dir, "awareness", "followup_for_consideration", "total_contacted_leads_for_followup_to_consider"
    )


def contacted_interested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads who successfully expressed interest in converting."""
    return _contacted(
        spark, data_dir, "consideration", "interested_for_conversion", "total_leads_interested_to_consider"
    )


def contacted_to_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads reached with a follow-up towards conversion."""
    return _contacted(
        spark, data_dir, "consideration", "followup_for_conversion", "total_leads_followed_up_for_conversion"
    )


def unreached_awareness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads called at the awareness stage but never reached there."""
    return engagement.unreached(_t(spark, data_dir, "interactions"), "awareness")


def unreached_consideration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads called at the consideration stage but never reached there."""
    return engagement.unreached(_t(spark, data_dir, "interactions"), "consideration")


def demo_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct leads who watched a demo."""
    return engagement.demo_attendance(_t(spark, data_dir, "demos"))


# Reasons -------------------------------------------------------------------

def demo_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each reason for skipping the demo was given."""
    return reasons.reason_counts(_t(spark, data_dir, "reasons"), reasons.DEMO)


def consider_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each reason for not considering was given."""
    return reasons.reason_counts(
        _t(spark, data_dir, "reasons"), reasons.CONSIDER, "total_leads_not_interested_to_consider"
    )


def convert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each reason for not converting was given."""
    return reasons.reason_counts(_t(spark, data_dir, "reasons"), reasons.CONVERT)


def _by(spark, data_dir, reason, segment):
    return reasons.reasons_by(_t(spark, data_dir, "reasons"), _t(spark, data_dir, "leads"), reason, segment)


def _by_age(spark, data_dir, reason):
    return reasons.reasons_by_cleaned_age(_t(spark, data_dir, "reasons"), _t(spark, data_dir, "leads"), reason)


def demo_reasons_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons for skipping the demo per education level."""
    return _by(spark, data_dir, reasons.DEMO, "current_education")


def demo_reasons_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons for skipping the demo per cleaned age."""
    return _by_age(spark, data_dir, reasons.DEMO)


def demo_reasons_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons for skipping the demo per city."""
    return _by(spark, data_dir, reasons.DEMO, "current_city")


def demo_reasons_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons for skipping the demo per acquisition channel."""
    return _by(spark, data_dir, reasons.DEMO, "lead_gen_source")


def consider_reasons_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons for not considering per education level."""
    return _by(spark, data_dir, reasons.CONSIDER, "current_education")


def consider_reasons_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons for not considering per cleaned age."""
    return _by_age(spark, data_dir, reasons.CONSIDER)


def consider_reasons_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons for not considering per city."""
    return _by(spark, data_dir, reasons.CONSIDER, "current_city")


def convert_reasons_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons for not converting per education level."""
    return _by(spark, data_dir, reasons.CONVERT, "current_education")


def convert_reasons_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons for not converting per cleaned age."""
    return _by_age(spark, data_dir, reasons.CONVERT)


def convert_reasons_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons for not converting per city."""
    return _by(spark, data_dir, reasons.CONVERT, "current_city")


def reason_share_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each pre-demo reason within each education level."""
    return reasons.reason_share_by(
        _t(spark, data_dir, "reasons"), _t(spark, data_dir, "leads"), reasons.DEMO, "current_education"
    )


def reason_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reason spellings with their merged form."""
    return reasons.reason_variants(_t(spark, data_dir, "reasons"))


# Opportunity -------------------------------------------------------------------

def recoverable_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct leads citing affordability, exact spelling."""
    return reasons.recoverable_by_reason(_t(spark, data_dir, "reasons"))


def dropped_before_demo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct leads with no demo view."""
    return opportunity.dropped_before_demo(_t(spark, data_dir, "leads"), _t(spark, data_dir, "demos"))


def missed_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interested leads never followed up towards conversion."""
    return opportunity.missed_followups(_t(spark, data_dir, "interactions"))


def recovery_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recoverable groups in one row."""
    return opportunity.recovery_sizing(
        *(_t(spark, data_dir, n) for n in ("leads", "demos", "reasons", "interactions"))
    )


def recovery_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions won back by pricing and follow-up changes at a 30% recovery rate."""
    return opportunity.recovery_projection(
        *(_t(spark, data_dir, n) for n in ("leads", "reasons", "interactions"))
    )


# Call log ---------------------------------------------------------------------

def lead_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each called lead's calls as one ordered list."""
    return calls.lead_journey(_t(spark, data_dir, "interactions"))


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of consecutive call pairs by stage."""
    return calls.stage_transitions(_t(spark, data_dir, "interactions"))


def calls_per_lead_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the number of calls per lead."""
    return calls.calls_per_lead_histogram(_t(spark, data_dir, "interactions"))


def weekly_call_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per calendar week and outcome."""
    return calls.weekly_call_volume(_t(spark, data_dir, "interactions"))


def first_contact_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from assignment to the first successful call per junior manager."""
    return calls.first_contact_delay(_t(spark, data_dir, "assignments"), _t(spark, data_dir, "interactions"))


def demo_to_followup_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from the first demo view to the first successful post-demo call."""
    return calls.demo_to_followup_delay(_t(spark, data_dir, "demos"), _t(spark, data_dir, "interactions"))


def top_called_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most-called leads."""
    return calls.top_called_leads(_t(spark, data_dir, "interactions"))


def approx_distinct_leads_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct leads per call stage."""
    return calls.approx_distinct_leads_by_stage(_t(spark, data_dir, "interactions"))


def approx_watch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate watched-percentage quantiles per language."""
    return calls.approx_watch_quantiles(_t(spark, data_dir, "demos"))


def approx_time_to_convert_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median days from assignment to conversion per cycle."""
    return calls.approx_time_to_convert_median(_t(spark, data_dir, "assignments"), _t(spark, data_dir, "interactions"))


def conversion_probability_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of eventually converting from each call stage."""
    return conversion_model.conversion_probability_by_stage(_t(spark, data_dir, "interactions"))


def lead_conversion_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-lead conversion score from a logistic regression.

    The per-lead features are written once to the shared folder and read
    back, so fitting and scoring scan a small stored table instead of
    rebuilding the features from the call log on every pass.
    """
    features = conversion_model.lead_features(
        *(_t(spark, data_dir, n) for n in ("leads", "assignments", "demos", "interactions"))
    )
    unit = new_run_dir(spark, "lead_conversion_score") + "/features"
    committed.write_once(features, unit)
    return conversion_model.score_leads(committed.read_unit(spark, unit))


# Profiling and quality ------------------------------------------------------------

def _tables(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    names = names or ["leads", "demos", "reasons", "assignments", "interactions"]
    return {n: _t(spark, data_dir, n) for n in names}


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the five raw tables."""
    return profiling.profile_shape(_tables(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of every column of the five raw tables."""
    return profiling.profile_nulls(_tables(spark, data_dir))


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-null count of every column."""
    return profiling.profile_schema(_tables(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated lead ids in the lead and reason tables."""
    return profiling.duplicate_keys(_tables(spark, data_dir, ["leads", "reasons"]))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully repeated rows per table."""
    return profiling.duplicate_rows(_tables(spark, data_dir, ["demos", "reasons", "assignments", "interactions"]))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every integer column."""
    return profiling.describe_numeric(_tables(spark, data_dir))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of every text column."""
    return profiling.describe_categorical(_tables(spark, data_dir))


def describe_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the parsed demo date."""
    return profiling.describe_dates(_t(spark, data_dir, "demos"))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of every column of leads, demos, calls and assignments."""
    return profiling.distinct_values(_tables(spark, data_dir, ["leads", "demos", "interactions", "assignments"]))


def profile_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the five raw tables."""
    return profiling.profile_all_tables(_tables(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of raw watched percentages."""
    return profiling.box_stats(_t(spark, data_dir, "demos"))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child-table rows whose lead is missing, written to a quarantine folder too."""
    tables = _tables(spark, data_dir)
    quality.write_quarantine(quality.orphan_quarantine(tables), new_run_dir(spark, "orphan_rows"))
    return quality.orphan_rows(tables)


def invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each value rule, written to a quarantine folder too."""
    tables = _tables(spark, data_dir, ["leads", "demos", "assignments", "interactions"])
    quality.write_quarantine(quality.invalid_quarantine(tables), new_run_dir(spark, "invalid_rows"))
    return quality.invalid_rows(tables)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the leads twice to a new named table and read it back."""
    run = new_run_dir(spark, "table_append")
    name = "leads_" + run.rsplit("run-", 1)[1]
    leads = _t(spark, data_dir, "leads")
    for _ in range(2):
        catalog.write_table(leads, name, mode="append", path=f"{run}/{name}")
    return catalog.read_table(spark, name)


def manager_followup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interested leads and the share followed up within seven days, per junior manager."""
    return engagement.followup_coverage_by_manager(_t(spark, data_dir, "assignments"), _t(spark, data_dir, "interactions"))


def conversion_by_watch_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demo viewers, conversions and conversion rate per band of a lead's best demo watch."""
    return engagement.conversion_by_watch_band(_t(spark, data_dir, "demos"), _t(spark, data_dir, "interactions"))


def reassignment_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads, conversions and conversion rate of single-cycle and reassigned leads."""
    return funnel.reassignment_outcome(_t(spark, data_dir, "assignments"), _t(spark, data_dir, "interactions"))


def reasons_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct leads per assignment cycle, stage and merged drop-out reason."""
    return reasons.reasons_by_cycle(_t(spark, data_dir, "reasons"), _t(spark, data_dir, "assignments"))


def stage_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between first calls at consecutive stages, per stage pair."""
    return calls.stage_dwell_time(_t(spark, data_dir, "interactions"))


def manager_call_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and conversions credited to the junior manager who held the lead on that day."""
    return managers.manager_call_credit(_t(spark, data_dir, "assignments"), _t(spark, data_dir, "interactions"))


def followup_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unconverted leads to call again and what was missed, stored in one folder per junior manager."""
    found = managers.followup_worklist(*[_t(spark, data_dir, name) for name in ("demos", "assignments", "interactions")])
    path = new_run_dir(spark, "followup_worklist")
    # Folders are named by a copy of the id, because names cannot tell empty texts from null.
    found.withColumn("manager", F.col("jnr_sm_id")).hint("rebalance", F.col("manager")).write.partitionBy("manager").parquet(path)
    return spark.read.schema(found.schema).parquet(path).select(*found.columns)


def conversion_curve_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of leads converted within each number of days from assignment, per acquisition channel."""
    return conversion_curve.conversion_curve(*[_t(spark, data_dir, name) for name in ("leads", "assignments", "interactions")], "lead_gen_source")


def top_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three main drop-out reasons per stage, overall and within each segment."""
    cleaned = [cleaning.clean_table(name, _t(spark, data_dir, name))[0] for name in ("reasons", "leads")]
    return reasons.top_reasons(*cleaned)


# Dashboard --------------------------------------------------------------------------

def dashboard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lead table that the dashboard reads: one resolved record per lead."""
    return _stored(dashboard.dashboard_model(*_tables(spark, data_dir).values()), "dashboard_model")


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals behind every slicer setting of the dashboard."""
    return _stored(dashboard.dashboard_totals(dashboard_model(spark, data_dir)), "dashboard_totals")


def conversion_hypothesis_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether conversion depends on each lead attribute, and how strongly."""
    return hypotheses.conversion_tests(_t(spark, data_dir, "leads"), _t(spark, data_dir, "interactions"))


def cycle_conversion_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sure the difference in conversion between every two cycles is."""
    return hypotheses.cycle_intervals(_t(spark, data_dir, "assignments"), _t(spark, data_dir, "interactions"))


def loss_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of lead attributes with an unusually high drop rate."""
    return segments.loss_segments(*[_t(spark, data_dir, name) for name in ("leads", "assignments", "interactions")])


def followup_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions to expect from following up the missed interested leads."""
    return opportunity.followup_uplift(*[_t(spark, data_dir, name) for name in ("leads", "assignments", "interactions")])


def reason_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-out reasons grouped with their other spellings."""
    return reason_groups.reason_spelling_groups(_t(spark, data_dir, "reasons"))


def call_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact attempts: calls to a lead at one stage without a pause of over 48 hours."""
    return bursts.call_bursts(_t(spark, data_dir, "interactions"))


def common_call_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of calls that commonly come before a conversion or a loss."""
    return call_paths.common_call_paths(_t(spark, data_dir, "interactions"))
