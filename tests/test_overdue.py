"""Overdue follow-ups: the stream against SQL over the whole log, for several ways of delivery."""

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from leadflow.schemas import INTERACTIONS
from leadflow.sources.tables import read_raw
from leadflow.streaming.overdue import OVERDUE_FOLLOWUPS_SQL, stream_overdue_followups
from oracle import assert_same, canonical


def deliver(calls, folder, bounds, first, files=2):
    """Write the calls between log times as one delivery per pair of bounds."""
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        at = F.unix_micros("logged_at")
        calls.where((at >= low) & (at < high)).repartition(files).write.parquet(f"{folder}/d{first + i}")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_equals_the_whole_log_also_after_restarts(spark, data_root, tmp_path, which):
    data_dir = f"{data_root}/{which}"
    calls = read_raw(spark, data_dir, "interactions")
    low, high = calls.agg(F.min(F.unix_micros("logged_at")), F.max(F.unix_micros("logged_at"))).first()
    bounds = [low + (high + 1 - low) * i // 4 for i in range(5)]
    args = f"{tmp_path}/in/*", f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    for i in range(4):
        deliver(calls, f"{tmp_path}/in", bounds[i:i + 2], i)
        found = stream_overdue_followups(spark, *args, files_per_batch=1 + i)
    assert_same(found, data_dir, OVERDUE_FOLLOWUPS_SQL)
    calls.where(F.unix_micros("logged_at") < bounds[2]).write.parquet(f"{tmp_path}/in/again")  # old records come once more
    assert_same(stream_overdue_followups(spark, *args), data_dir, OVERDUE_FOLLOWUPS_SQL)


def test_times_at_the_very_edge(spark, tmp_path):
    """Made-up calls exactly at, and a microsecond beside, deadlines and ends of weeks."""
    start, week, us = dt.datetime(2022, 3, 3), dt.timedelta(days=7), dt.timedelta(microseconds=1)
    rng, rows = random.Random(2), []
    for i in range(300):
        at = start + rng.choice([dt.timedelta(0), us, dt.timedelta(days=3)]) + rng.randint(0, 3) * week
        rows.append((f"L{i % 40}", "consideration", "interested_for_conversion", at))
        rows.append((f"L{rng.randint(0, 60)}", rng.choice(["lead", None]), "followup_for_conversion", at + rng.choice([-us, 0 * us, us]) + rng.randint(0, 2) * week))
    rows = [(i, lead, stage, None, None, reason, at) for i, (lead, stage, reason, at) in enumerate(rows)]
    calls = spark.createDataFrame(rows + rows[:50], INTERACTIONS)
    (tmp_path / "whole").mkdir()
    calls.coalesce(1).write.parquet(f"{tmp_path}/whole/interactions.parquet")
    calls.repartition(3).write.parquet(f"{tmp_path}/in/all")
    found = stream_overdue_followups(spark, f"{tmp_path}/in/*", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    sql = OVERDUE_FOLLOWUPS_SQL.replace("interactions", f"'{tmp_path}/whole/interactions.parquet/*.parquet'")
    expected = canonical(duckdb.sql(sql).fetchall())
    assert canonical(found.collect()) == expected and 0 < len(expected) < 300
