"""Per-lead work stays dealt over all shuffle partitions, however well the rows compress."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from leadflow.operators import profiling, reasons
from leadflow.operators.dashboard import dashboard_model
from leadflow.schemas import RAW_TABLES
from leadflow.streaming.monitors import first_calls


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up rows: 50 leads with one row in each table.
    values = {"int": int, "bigint": int, "string": "L{}".format, "timestamp": lambda i: datetime(2022, 1, 3, 0, i)}
    return {name: spark.createDataFrame([tuple(values[f.dataType.simpleString()](i) for f in schema) for i in range(50)], schema)
            for name, schema in RAW_TABLES.items()}


def n_partitions(df):
    return df.rdd.getNumPartitions()


def test_lead_table_keeps_its_partitions(spark, tables):
    model = dashboard_model(*(tables[name] for name in ("leads", "demos", "reasons", "assignments", "interactions")))
    assert n_partitions(model) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_first_calls_keep_their_partitions(spark, tables):
    calls = tables["interactions"].select("lead_id", "lead_stage", "call_id", "logged_at", F.lit(True).alias("failed"))
    assert n_partitions(first_calls(calls)) == int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("counts", [
    lambda t: reasons.reasons_by_cleaned_age(t["reasons"], t["leads"], reasons.CONVERT),
    lambda t: reasons.reasons_by_cleaned_age(t["reasons"], t["leads"], reasons.CONSIDER),
    lambda t: reasons.reasons_by_cleaned_age(t["reasons"], t["leads"], reasons.DEMO),
    lambda t: reasons.reasons_by_cycle(t["reasons"], t["assignments"]),
])
def test_reasons_meet_their_leads_in_all_partitions(tables, counts):
    plan = counts(tables)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


def test_distinct_values_keep_their_partitions(spark, tables):
    assert n_partitions(profiling.distinct_values(tables)) == int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("counts", [profiling.duplicate_rows, profiling.value_counts])
def test_tables_are_dealt_before_they_are_counted(tables, counts):
    """Every table is dealt in parts, then what was counted by value; nothing is dealt in between."""
    plan = counts(tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") > len(tables)
    assert not [line for line in plan.splitlines() if "_part" in line and "ENSURE_REQUIREMENTS" in line]
