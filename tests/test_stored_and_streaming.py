"""Jobs that write tables or run as streams: results, reruns and restarts."""

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow.operators import cleaning, funnel
from leadflow.plans import loading, report
from leadflow.schemas import INTERACTIONS
from leadflow.sources.catalog import read_table, write_table
from leadflow.sources.committed import committed_attempt, read_unit, write_once
from leadflow.sources.files import read_csv, write_csv
from leadflow.sources.tables import read_raw
from leadflow.streaming import call_log, monitors
from oracle import assert_same, canonical, duck


def fresh_dir():
    return tempfile.mkdtemp(prefix="leadflow-test-")


def multiset(df):
    return canonical(df.collect())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("leads", cleaning.CLEANED_LEADS_SQL),
        ("demos", cleaning.CLEANED_DEMOS_SQL),
        ("reasons", cleaning.CLEANED_REASONS_SQL),
        ("assignments", cleaning.CLEANED_ASSIGNMENTS_SQL),
        ("interactions", cleaning.CLEANED_INTERACTIONS_SQL),
    ],
)
def test_cleaned_tables_match_sql(spark, data_root, which, name, sql):
    data_dir = f"{data_root}/{which}"
    stored = loading.write_cleaned_table(spark, data_dir, name, fresh_dir())
    assert_same(stored, data_dir, sql)


def test_cleaned_reasons_is_idempotent(spark, odd_dir):
    once = cleaning.merge_reason_spellings(read_raw(spark, odd_dir, "reasons"))
    assert multiset(cleaning.merge_reason_spellings(once)) == multiset(once)


def test_load_raw_tables_counts_and_rerun(spark, odd_dir):
    out = fresh_dir()
    first = {r.table_name: r for r in loading.load_raw_tables(spark, odd_dir, out).collect()}
    bad = {
        "demos": "demo_watched_date",
        "assignments": "assigned_date",
        "interactions": "call_done_date",
    }
    for table, row in first.items():
        _, [(n,)] = duck(odd_dir, f"SELECT count(*) FROM {table}")
        assert row.rows_read == n
        assert row.rows_read == row.rows_written + row.rows_rejected
        if table in bad:
            c = bad[table]
            _, [(rej,)] = duck(
                odd_dir,
                f"SELECT count(*) FILTER (WHERE {c} IS NOT NULL AND "
                f"({cleaning.valid_date_sql(c)}) IS NULL) FROM {table}",
            )
            assert row.rows_rejected == rej
        else:
            assert row.rows_rejected == 0
    attempts = {t: committed_attempt(spark, f"{out}/tables/{t}") for t in first}
    again = {r.table_name: r for r in loading.load_raw_tables(spark, odd_dir, out).collect()}
    assert again == first
    assert {t: committed_attempt(spark, f"{out}/tables/{t}") for t in first} == attempts


def test_stage_texts_come_back_unchanged(spark, odd_dir):
    # Made-up stages that folder names cannot carry.
    calls = read_raw(spark, odd_dir, "interactions").limit(30)
    for stages in [["", "01", None, "a b/c=d"], ["01"]]:
        choices = F.array(*[F.lit(s) for s in stages])
        given = fresh_dir()
        calls.withColumn("lead_stage", F.get(choices, F.pmod(F.hash("call_id"), F.lit(len(stages))))).write.parquet(f"{given}/interactions.parquet")
        stored = loading.write_cleaned_table(spark, given, "interactions", fresh_dir())
        kept, _ = cleaning.clean_table("interactions", read_raw(spark, given, "interactions"))
        assert multiset(stored.select("call_id", "lead_stage")) == multiset(kept.select("call_id", "lead_stage"))


def test_load_counts_show_lost_rows(spark, odd_dir, data_root):
    out = fresh_dir()
    loading.load_raw_tables(spark, odd_dir, out)
    # The tables stored from one folder do not hold the rows of the other.
    later = loading.load_raw_tables(spark, f"{data_root}/sf0.01", out).collect()
    for row in later:
        assert row.rows_read == read_raw(spark, f"{data_root}/sf0.01", row.table_name).count()
        assert row.rows_read != row.rows_written + row.rows_rejected


def test_stage_funnel_of_an_empty_landing_folder(spark):
    landing = fresh_dir()
    assert monitors.stream_stage_funnel(spark, landing, fresh_dir(), fresh_dir()).collect() == []


def test_report_run_resumes_without_redoing_reports(spark, odd_dir):
    out = fresh_dir()
    cleaned = loading.write_cleaned_tables(spark, odd_dir, out)
    names = list(report.ANALYSES)
    report.run_reports(spark, cleaned, out, only=names[:3]).collect()
    before = {n: committed_attempt(spark, f"{out}/reports/{n}") for n in names[:3]}
    assert all(before.values())
    assert committed_attempt(spark, f"{out}/reports/{names[3]}") is None
    result = {r.report_name: r.n_rows for r in report.run_reports(spark, cleaned, out).collect()}
    assert set(result) == set(names)
    assert {n: committed_attempt(spark, f"{out}/reports/{n}") for n in names[:3]} == before
    tables = {k: loading.as_date_text(v) for k, v in cleaned.items()}
    for name in ["total_leads", "unreached_awareness", "demo_reasons_by_age", "assignment_date_gaps"]:
        assert result[name] == report.ANALYSES[name](tables).count()


def test_drop_rates_come_from_the_stored_counts(spark, odd_dir):
    out = fresh_dir()
    cleaned = loading.write_cleaned_tables(spark, odd_dir, out)
    # Made-up counts, so that rates counted anew would differ.
    counts = spark.sql("SELECT 100L AS total_leads, 50L AS awareness_leads, 20L AS consideration_leads, 5L AS conversion_leads")
    write_once(counts, f"{out}/reports/funnel_counts")
    report.run_reports(spark, cleaned, out, only=["funnel_counts", "funnel_drop_rates"])
    assert [tuple(r) for r in read_unit(spark, f"{out}/reports/funnel_drop_rates").collect()] == [(50.0, 60.0, 75.0)]


def test_csv_round_trip(spark, odd_dir):
    calls = read_raw(spark, odd_dir, "interactions")
    folder = f"{fresh_dir()}/calls_csv"
    write_csv(calls, folder)
    assert multiset(read_csv(spark, folder, INTERACTIONS)) == multiset(calls)


def test_csv_line_that_does_not_fit_fails(spark):
    folder = fresh_dir()
    with open(os.path.join(folder, "bad.csv"), "w") as f:
        # Made-up call rows for the test; the second has text where a number belongs.
        f.write("call_id,lead_id,lead_stage,call_done_date,call_status,call_reason,logged_at\n")
        f.write("1,USR1,lead,1/2/2022,successful,demo_schedule,2022-01-02 10:00:00.000000\n")
        f.write("x,USR2,lead,1/2/2022,successful,demo_schedule,2022-01-02 10:00:00\n")
    with pytest.raises(Exception):
        read_csv(spark, folder, INTERACTIONS).collect()


def test_table_append_twice_doubles_rows(spark, odd_dir):
    leads = read_raw(spark, odd_dir, "leads")
    folder = fresh_dir()
    name = "leads_twice_" + os.path.basename(folder).replace("-", "_")
    for _ in range(2):
        write_table(leads, name, path=f"{folder}/t")
    stored = read_table(spark, name)
    assert stored.schema == leads.schema
    assert multiset(stored) == sorted(multiset(leads) * 2, key=repr)


def make_landing(spark, data_dir, parts=3):
    """Batch folders of the call log split by log time, written in order."""
    run = fresh_dir()
    calls = read_raw(spark, data_dir, "interactions")
    lo, hi = calls.agg(F.min(F.unix_micros("logged_at")), F.max(F.unix_micros("logged_at"))).first()
    width = (hi - lo) // parts + 1
    batch = F.floor((F.unix_micros("logged_at") - F.lit(lo)) / F.lit(width))
    for i in range(parts):
        calls.where(batch == i).write.parquet(f"{run}/landing/b={i}")
    return run, calls


def test_call_log_append_resumes_exactly_once(spark, odd_dir):
    run, calls = make_landing(spark, odd_dir)
    # First run sees only the first two batches (the third has not arrived).
    os.rename(f"{run}/landing/b=2", f"{run}/later_b2")
    call_log.append_call_log(spark, f"{run}/landing/*", f"{run}/table", f"{run}/ckpt")
    os.rename(f"{run}/later_b2", f"{run}/landing/b=2")
    call_log.append_call_log(spark, f"{run}/landing/*", f"{run}/table", f"{run}/ckpt")
    stored = call_log.append_call_log(spark, f"{run}/landing/*", f"{run}/table", f"{run}/ckpt")
    assert multiset(stored) == multiset(calls)


def test_lead_status_upsert_equals_one_pass(spark, odd_dir):
    run, calls = make_landing(spark, odd_dir)
    os.rename(f"{run}/landing/b=2", f"{run}/later_b2")
    call_log.upsert_lead_status(spark, f"{run}/landing/*", f"{run}/status", f"{run}/ckpt")
    os.rename(f"{run}/later_b2", f"{run}/landing/b=2")
    streamed = call_log.upsert_lead_status(spark, f"{run}/landing/*", f"{run}/status", f"{run}/ckpt")
    assert multiset(streamed) == multiset(call_log.lead_status(calls))


def test_lead_status_compaction_keeps_the_result(spark, odd_dir):
    run, calls = make_landing(spark, odd_dir, parts=5)
    streamed = call_log.upsert_lead_status(
        spark, f"{run}/landing/*", f"{run}/status", f"{run}/ckpt", compact_every=2
    )
    assert multiset(streamed) == multiset(call_log.lead_status(calls))
    assert committed_attempt(spark, f"{run}/status/base/b=000000000003") is not None


def test_lead_status_furthest_stage_rule(spark):
    # Made-up call rows for the test.
    rows = [
        (1, "A", "lead", "1/3/2022", "successful", "x"),
        (2, "A", "consideration", "1/9/2022", None, "x"),
        (3, "A", "bogus", "2022-01-10", "successful", "x"),
        (4, "B", None, "1/5/2022", "Successful", "x"),
    ]
    df = spark.createDataFrame(
        [(*r, None) for r in rows], INTERACTIONS
    ).withColumn("logged_at", F.timestamp_seconds(F.col("call_id")))
    got = {r.lead_id: r for r in call_log.lead_status(df).collect()}
    assert got["A"].furthest_stage == "consideration"
    assert (got["A"].n_calls, got["A"].n_successful) == (3, 2)
    assert str(got["A"].last_call_date) == "2022-01-09"
    assert got["B"].furthest_stage is None and got["B"].n_successful == 0


def test_stream_stage_funnel_equals_batch(spark, odd_dir):
    run, calls = make_landing(spark, odd_dir)
    streamed = monitors.stream_stage_funnel(spark, f"{run}/landing/*", f"{run}/out", f"{run}/ckpt")
    assert multiset(streamed) == multiset(monitors.stage_funnel(calls))
    _, expected = duck(
        odd_dir,
        "SELECT lead_stage, count(DISTINCT lead_id), count(DISTINCT lead_id) FILTER "
        "(WHERE call_status = 'successful') FROM interactions WHERE lead_stage IS NOT NULL GROUP BY 1",
    )
    assert multiset(streamed) == canonical(expected)


def test_stream_daily_counts_equals_batch(spark, odd_dir):
    run, calls = make_landing(spark, odd_dir)
    streamed = monitors.stream_daily_counts(spark, f"{run}/landing/*", f"{run}/out", f"{run}/ckpt")
    assert multiset(streamed) == multiset(monitors.daily_counts(calls))
    finished = monitors.finished_days(spark, f"{run}/out")
    assert finished is not None
    keys = finished.groupBy("call_date", "lead_stage").count().where("count > 1")
    assert keys.count() == 0


def test_daily_late_rule_uses_own_values(spark):
    # Made-up call rows for the test: logged 7 days 23h after the call day, then exactly 8 days.
    df = spark.createDataFrame(
        [
            (1, "A", "lead", "1/1/2022", "successful", "x", "2022-01-08 23:59:59"),
            (2, "B", "lead", "1/1/2022", "successful", "x", "2022-01-09 00:00:00"),
        ],
        "call_id long, lead_id string, lead_stage string, call_done_date string, call_status string, "
        "call_reason string, logged_at string",
    ).withColumn("logged_at", F.to_timestamp("logged_at"))
    rows = monitors.daily_counts(df).collect()
    assert [(r.n_calls, r.n_leads) for r in rows] == [(1, 1)]


def test_stream_alerts_equal_batch(spark, odd_dir):
    run, calls = make_landing(spark, odd_dir)
    streamed = monitors.stream_unreached_alerts(spark, f"{run}/landing/*", f"{run}/alerts", f"{run}/ckpt")
    assert multiset(streamed) == multiset(monitors.unreached_alerts(calls))
    again = monitors.stream_unreached_alerts(spark, f"{run}/landing/*", f"{run}/alerts", f"{run}/ckpt")
    assert multiset(again) == multiset(streamed)


def make_mixed_files(spark, data_dir):
    """The call log dealt over seven files regardless of log time, so early calls stand in late files."""
    run = fresh_dir()
    calls = read_raw(spark, data_dir, "interactions")
    calls.repartition(7, F.xxhash64("call_id")).write.parquet(f"{run}/landing/b=0")
    return run, calls


def test_alerts_do_not_depend_on_the_files_of_a_delivery(spark, data_root):
    run, calls = make_mixed_files(spark, f"{data_root}/sf0.001")
    streamed = monitors.stream_unreached_alerts(spark, f"{run}/landing/*", f"{run}/alerts", f"{run}/ckpt")
    assert streamed.count() > 0
    assert multiset(streamed) == multiset(monitors.unreached_alerts(calls))


def test_finished_days_have_their_final_counts(spark, data_root):
    run, calls = make_mixed_files(spark, f"{data_root}/sf0.001")
    monitors.stream_daily_counts(spark, f"{run}/landing/*", f"{run}/out", f"{run}/ckpt")
    finished = monitors.finished_days(spark, f"{run}/out")
    final = monitors.daily_counts(calls)
    assert finished.count() > 0
    assert multiset(finished) == multiset(final.join(finished.select("call_date").distinct(), "call_date").select(*finished.columns))


@pytest.mark.parametrize("stream,batch", [
    (monitors.stream_stage_funnel, monitors.stage_funnel),
    (monitors.stream_daily_counts, monitors.daily_counts),
])
def test_running_counts_over_one_and_many_micro_batches(spark, stream, batch):
    run = fresh_dir()
    # Made-up calls: 40 leads, some called again in other files, some stages and statuses null.
    rows = [(i, f"L{i % 40}", [None, "lead", "awareness"][i % 3], f"1/{1 + i % 5}/2022", [None, "successful"][i % 2], "x", None) for i in range(300)]
    calls = spark.createDataFrame(rows, INTERACTIONS).withColumn("logged_at", F.timestamp_seconds(F.lit(1_641_200_000) + F.col("call_id")))
    calls.repartition(7, F.xxhash64("call_id")).write.parquet(f"{run}/landing/b=0")
    expected = multiset(batch(calls))
    assert multiset(stream(spark, f"{run}/landing/*", f"{run}/one", f"{run}/ckpt-one")) == expected
    assert len(os.listdir(f"{run}/one/snapshots")) == 1
    assert multiset(stream(spark, f"{run}/landing/*", f"{run}/many", f"{run}/ckpt-many", files_per_batch=2)) == expected
    assert len(os.listdir(f"{run}/many/snapshots")) > 1


def test_running_counts_go_on_after_a_restart(spark):
    run = fresh_dir()
    # Made-up calls: the second delivery repeats a lead, also with a null stage, and brings a new one.
    for i, leads in enumerate(["AB", "AC"]):
        rows = [(i, lead, stage, "1/3/2022", "successful", "x") for lead in leads for stage in ("lead", None)]
        calls = spark.createDataFrame([(*r, None) for r in rows], INTERACTIONS).withColumn("logged_at", F.timestamp_seconds(F.lit(1_641_200_000 + i)))
        calls.write.parquet(f"{run}/landing/b={i}")
        funnel_now = monitors.stream_stage_funnel(spark, f"{run}/landing/*", f"{run}/funnel", f"{run}/ckpt-funnel").collect()
        daily_now = monitors.stream_daily_counts(spark, f"{run}/landing/*", f"{run}/daily", f"{run}/ckpt-daily").collect()
    assert [tuple(r) for r in funnel_now] == [("lead", 3, 3)]
    assert {(r.lead_stage, r.n_calls, r.n_successful, r.n_leads) for r in daily_now} == {("lead", 4, 4, 3), (None, 4, 4, 3)}


def test_csv_as_other_tools_write_it(spark):
    # Made-up fields with commas, doubled quotes and a line break.
    rows = [["1", 'say "hi", twice'], ["2", "two\nlines"], ["3", ""]]
    folder = fresh_dir()
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/good.csv", "w", newline="") as file:
        csv.writer(file).writerows([["id", "note"], *rows])
    with open(f"{folder}/swapped.csv", "w", newline="") as file:
        csv.writer(file).writerows([["note", "id"], ["x", "1"]])
    schema = StructType.fromDDL("id string, note string")
    got = read_csv(spark, f"{folder}/good.csv", schema, multi_line=True).collect()
    assert [[r.id, r.note or ""] for r in got] == rows
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, f"{folder}/swapped.csv", schema).collect()


def test_call_log_is_filtered_where_it_is_read(spark, sf001):
    calls = spark.read.parquet(f"{sf001}/interactions.parquet")
    leads = spark.read.parquet(f"{sf001}/leads.parquet")
    plan = funnel.conversion_rate(leads, calls)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(lead_stage,conversion)" in plan
