"""Declared schemas of the five raw funnel tables.

Dates arrive as text (``M/d/yyyy``) and are parsed by the cleaning jobs,
so every date column is a string here.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LEADS = StructType(
    [
        StructField("lead_id", StringType()),
        StructField("age", IntegerType()),
        StructField("gender", StringType()),
        StructField("current_city", StringType()),
        StructField("current_education", StringType()),
        StructField("parent_occupation", StringType()),
        StructField("lead_gen_source", StringType()),
    ]
)

DEMOS = StructType(
    [
        StructField("lead_id", StringType()),
        StructField("demo_watched_date", StringType()),
        StructField("language", StringType()),
        StructField("watched_percentage", IntegerType()),
    ]
)

REASONS = StructType(
    [
        StructField("lead_id", StringType()),
        StructField("reasons_for_not_interested_in_demo", StringType()),
        StructField("reasons_for_not_interested_to_consider", StringType()),
        StructField("reasons_for_not_interested_to_convert", StringType()),
    ]
)

ASSIGNMENTS = StructType(
    [
        StructField("snr_sm_id", StringType()),
        StructField("jnr_sm_id", StringType()),
        StructField("assigned_date", StringType()),
        StructField("cycle", IntegerType()),
        StructField("lead_id", StringType()),
    ]
)

INTERACTIONS = StructType(
    [
        StructField("call_id", LongType()),
        StructField("lead_id", StringType()),
        StructField("lead_stage", StringType()),
        StructField("call_done_date", StringType()),
        StructField("call_status", StringType()),
        StructField("call_reason", StringType()),
        StructField("logged_at", TimestampType()),
    ]
)

RAW_TABLES = {
    "leads": LEADS,
    "demos": DEMOS,
    "reasons": REASONS,
    "assignments": ASSIGNMENTS,
    "interactions": INTERACTIONS,
}

# The text date column of each table that has one.
DATE_COLUMNS = {
    "demos": "demo_watched_date",
    "assignments": "assigned_date",
    "interactions": "call_done_date",
}

REASON_COLUMNS = [
    "reasons_for_not_interested_in_demo",
    "reasons_for_not_interested_to_consider",
    "reasons_for_not_interested_to_convert",
]
