"""Each analysis against its reference SQL run by DuckDB over the same tables.

Runs on the sf0.01 tables and on the small table copy with nulls,
repeated rows and repeated keys.
"""

import pytest

from leadflow.operators import (
    bursts,
    calls,
    cleaning,
    conversion_curve,
    cycles,
    dashboard,
    engagement,
    funnel,
    managers,
    opportunity,
    profiling,
    quality,
    reasons,
    segments,
    volumes,
)
from leadflow.plans import jobs
from oracle import assert_same

CASES = {
    "total_leads": (jobs.total_leads, volumes.TOTAL_LEADS_SQL),
    "leads_by_source": (jobs.leads_by_source, volumes.LEADS_BY_SOURCE_SQL),
    "leads_by_education": (jobs.leads_by_education, volumes.LEADS_BY_EDUCATION_SQL),
    "leads_by_gender": (jobs.leads_by_gender, volumes.LEADS_BY_GENDER_SQL),
    "leads_by_age": (jobs.leads_by_age, volumes.LEADS_BY_AGE_SQL),
    "leads_per_cycle": (jobs.leads_per_cycle, volumes.LEADS_PER_CYCLE_SQL),
    "distinct_leads_per_cycle": (jobs.distinct_leads_per_cycle, volumes.DISTINCT_LEADS_PER_CYCLE_SQL),
    "mean_age_by_education": (jobs.mean_age_by_education, volumes.MEAN_AGE_BY_EDUCATION_SQL),
    "mean_watch_by_language": (jobs.mean_watch_by_language, volumes.MEAN_WATCH_BY_LANGUAGE_SQL),
    "valid_ages": (jobs.valid_ages, cleaning.VALID_AGES_SQL),
    "age_outliers": (jobs.age_outliers, cleaning.AGE_OUTLIERS_SQL),
    "valid_watch": (jobs.valid_watch, cleaning.VALID_WATCH_SQL),
    "watch_outliers": (jobs.watch_outliers, cleaning.WATCH_OUTLIERS_SQL),
    "replace_ages": (jobs.replace_ages, cleaning.REPLACE_AGES_SQL),
    "replace_watch": (jobs.replace_watch, cleaning.REPLACE_WATCH_SQL),
    "impute_outliers": (jobs.impute_outliers, cleaning.IMPUTE_OUTLIERS_SQL),
    "education_groups": (jobs.education_groups, cleaning.EDUCATION_GROUPS_SQL),
    "parse_dates": (jobs.parse_dates, cleaning.PARSE_DATES_SQL),
    "cycle_calendar": (jobs.cycle_calendar, cycles.CYCLE_CALENDAR_SQL),
    "assignment_date_gaps": (jobs.assignment_date_gaps, cycles.ASSIGNMENT_DATE_GAPS_SQL),
    "cycle_gaps": (jobs.cycle_gaps, cycles.CYCLE_GAPS_SQL),
    "funnel_counts": (jobs.funnel_counts, funnel.FUNNEL_COUNTS_SQL),
    "funnel_drop_rates": (jobs.funnel_drop_rates, funnel.FUNNEL_DROP_RATES_SQL),
    "funnel_summary": (jobs.funnel_summary, funnel.FUNNEL_SUMMARY_SQL),
    "conversion_rate": (jobs.conversion_rate, funnel.CONVERSION_RATE_SQL),
    "funnel_reach": (jobs.funnel_reach, funnel.FUNNEL_REACH_SQL),
    "conversions_per_cycle": (jobs.conversions_per_cycle, funnel.CONVERSIONS_PER_CYCLE_SQL),
    "drop_rate_by_education": (jobs.drop_rate_by_education, funnel.DROP_RATE_BY_EDUCATION_SQL),
    "drop_rate_by_source": (jobs.drop_rate_by_source, funnel.DROP_RATE_BY_SOURCE_SQL),
    "exit_stage_by_education": (jobs.exit_stage_by_education, funnel.EXIT_STAGE_BY_EDUCATION_SQL),
    "funnel_by_cycle": (jobs.funnel_by_cycle, funnel.FUNNEL_BY_CYCLE_SQL),
    "conversion_by_manager": (jobs.conversion_by_manager, funnel.CONVERSION_BY_MANAGER_SQL),
    "education_scorecard": (jobs.education_scorecard, funnel.EDUCATION_SCORECARD_SQL),
    "contacted_introduction": (jobs.contacted_introduction, engagement.CONTACTED_INTRODUCTION_SQL),
    "contacted_demo_schedule": (jobs.contacted_demo_schedule, engagement.CONTACTED_DEMO_SCHEDULE_SQL),
    "contacted_post_demo": (jobs.contacted_post_demo, engagement.CONTACTED_POST_DEMO_SQL),
    "contacted_to_consider": (jobs.contacted_to_consider, engagement.CONTACTED_TO_CONSIDER_SQL),
    "contacted_interested": (jobs.contacted_interested, engagement.CONTACTED_INTERESTED_SQL),
    "contacted_to_convert": (jobs.contacted_to_convert, engagement.CONTACTED_TO_CONVERT_SQL),
    "unreached_awareness": (jobs.unreached_awareness, engagement.UNREACHED_AWARENESS_SQL),
    "unreached_consideration": (jobs.unreached_consideration, engagement.UNREACHED_CONSIDERATION_SQL),
    "demo_attendance": (jobs.demo_attendance, engagement.DEMO_ATTENDANCE_SQL),
    "demo_reasons": (jobs.demo_reasons, reasons.DEMO_REASONS_SQL),
    "consider_reasons": (jobs.consider_reasons, reasons.CONSIDER_REASONS_SQL),
    "convert_reasons": (jobs.convert_reasons, reasons.CONVERT_REASONS_SQL),
    "demo_reasons_by_education": (jobs.demo_reasons_by_education, reasons.DEMO_REASONS_BY_EDUCATION_SQL),
    "demo_reasons_by_age": (jobs.demo_reasons_by_age, reasons.DEMO_REASONS_BY_AGE_SQL),
    "demo_reasons_by_city": (jobs.demo_reasons_by_city, reasons.DEMO_REASONS_BY_CITY_SQL),
    "demo_reasons_by_source": (jobs.demo_reasons_by_source, reasons.DEMO_REASONS_BY_SOURCE_SQL),
    "consider_reasons_by_education": (jobs.consider_reasons_by_education, reasons.CONSIDER_REASONS_BY_EDUCATION_SQL),
    "consider_reasons_by_age": (jobs.consider_reasons_by_age, reasons.CONSIDER_REASONS_BY_AGE_SQL),
    "consider_reasons_by_city": (jobs.consider_reasons_by_city, reasons.CONSIDER_REASONS_BY_CITY_SQL),
    "convert_reasons_by_education": (jobs.convert_reasons_by_education, reasons.CONVERT_REASONS_BY_EDUCATION_SQL),
    "convert_reasons_by_age": (jobs.convert_reasons_by_age, reasons.CONVERT_REASONS_BY_AGE_SQL),
    "convert_reasons_by_city": (jobs.convert_reasons_by_city, reasons.CONVERT_REASONS_BY_CITY_SQL),
    "reason_share_by_education": (jobs.reason_share_by_education, reasons.REASON_SHARE_BY_EDUCATION_SQL),
    "reason_variants": (jobs.reason_variants, reasons.REASON_VARIANTS_SQL),
    "recoverable_by_reason": (jobs.recoverable_by_reason, reasons.RECOVERABLE_BY_REASON_SQL),
    "dropped_before_demo": (jobs.dropped_before_demo, opportunity.DROPPED_BEFORE_DEMO_SQL),
    "missed_followups": (jobs.missed_followups, opportunity.MISSED_FOLLOWUPS_SQL),
    "recovery_sizing": (jobs.recovery_sizing, opportunity.RECOVERY_SIZING_SQL),
    "calls_per_lead_histogram": (jobs.calls_per_lead_histogram, calls.CALLS_PER_LEAD_HISTOGRAM_SQL),
    "stage_transitions": (jobs.stage_transitions, calls.STAGE_TRANSITIONS_SQL),
    "weekly_call_volume": (jobs.weekly_call_volume, calls.WEEKLY_CALL_VOLUME_SQL),
    "first_contact_delay": (jobs.first_contact_delay, calls.FIRST_CONTACT_DELAY_SQL),
    "demo_to_followup_delay": (jobs.demo_to_followup_delay, calls.DEMO_TO_FOLLOWUP_DELAY_SQL),
    "top_called_leads": (jobs.top_called_leads, calls.TOP_CALLED_LEADS_SQL),
    "profile_shape": (jobs.profile_shape, profiling.PROFILE_SHAPE_SQL),
    "profile_nulls": (jobs.profile_nulls, profiling.PROFILE_NULLS_SQL),
    "duplicate_keys": (jobs.duplicate_keys, profiling.DUPLICATE_KEYS_SQL),
    "duplicate_rows": (jobs.duplicate_rows, profiling.DUPLICATE_ROWS_SQL),
    "describe_numeric": (jobs.describe_numeric, profiling.DESCRIBE_NUMERIC_SQL),
    "describe_categorical": (jobs.describe_categorical, profiling.DESCRIBE_CATEGORICAL_SQL),
    "box_stats": (jobs.box_stats, profiling.BOX_STATS_SQL),
    "profile_schema": (jobs.profile_schema, profiling.PROFILE_SCHEMA_SQL),
    "distinct_values": (jobs.distinct_values, profiling.DISTINCT_VALUES_SQL),
    "profile_all_tables": (jobs.profile_all_tables, profiling.PROFILE_ALL_TABLES_SQL),
    "orphan_rows": (jobs.orphan_rows, quality.ORPHAN_ROWS_SQL),
    "invalid_rows": (jobs.invalid_rows, quality.INVALID_ROWS_SQL),
    "manager_followup_coverage": (jobs.manager_followup_coverage, engagement.MANAGER_FOLLOWUP_COVERAGE_SQL),
    "reasons_by_cycle": (jobs.reasons_by_cycle, reasons.REASONS_BY_CYCLE_SQL),
    "conversion_by_watch_band": (jobs.conversion_by_watch_band, engagement.CONVERSION_BY_WATCH_BAND_SQL),
    "reassignment_outcome": (jobs.reassignment_outcome, funnel.REASSIGNMENT_OUTCOME_SQL),
    "manager_call_credit": (jobs.manager_call_credit, managers.MANAGER_CALL_CREDIT_SQL),
    "followup_worklist": (jobs.followup_worklist, managers.FOLLOWUP_WORKLIST_SQL),
    "conversion_curve_by_source": (jobs.conversion_curve_by_source, conversion_curve.CONVERSION_CURVE_BY_SOURCE_SQL),
    "dashboard_model": (jobs.dashboard_model, dashboard.DASHBOARD_MODEL_SQL),
    "dashboard_totals": (jobs.dashboard_totals, dashboard.DASHBOARD_TOTALS_SQL),
    "call_bursts": (jobs.call_bursts, bursts.CALL_BURSTS_SQL),
    "followup_uplift": (jobs.followup_uplift, opportunity.FOLLOWUP_UPLIFT_SQL),
    "loss_segments": (jobs.loss_segments, segments.LOSS_SEGMENTS_SQL),
    "top_drop_reasons": (jobs.top_drop_reasons, reasons.TOP_DROP_REASONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, which):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{which}"
    assert_same(job(spark, data_dir), data_dir, sql)
