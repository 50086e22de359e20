"""Changes between two loads against plain counting of rows."""

import random
from collections import Counter

from leadflow.operators.load_changes import PARTS, changed_parts, table_changes


def test_equals_counting(spark):
    rng = random.Random(1)
    row = lambda: (rng.choice(["A", "B", "C", "D", None]), rng.choice([None, "x", "", "null"]), rng.choice([None, "x", ""]), rng.choice([None, 0, 1]))
    same = [("same", "x", None, 1), ("same", None, "x", 1)] * 3
    earlier, later = [row() for _ in range(60)] + same, [row() for _ in range(60)] + same[::-1]
    schema = "lead_id string, a string, b string, n int"
    found = {r.lead_id: (r.n_added, r.n_repeated, r.n_removed) for r in table_changes(spark.createDataFrame(earlier, schema), spark.createDataFrame(later, schema)).collect()}
    a, b, expected = Counter(earlier), Counter(later), {}
    for r in a.keys() | b.keys():
        if a[r] != b[r]:
            added, repeated, removed = expected.get(r[0], (0, 0, 0))
            expected[r[0]] = (added + b[r] * (a[r] == 0), repeated + (b[r] - a[r]) * (0 < a[r] < b[r]), removed + max(0, a[r] - b[r]))
    assert found == expected and "same" not in found


def test_equal_parts_are_skipped(spark):
    rows = spark.range(20_000).selectExpr("concat('L', id % 9000) AS lead_id", "id % 7 AS n", "cast(null AS string) AS a", "'x' AS b")
    assert changed_parts(rows, rows.repartition(5)) == []
    assert len(changed_parts(rows, rows.union(rows.where("lead_id = 'L17'")))) == 1
    swapped = rows.selectExpr("lead_id", "n", "if(lead_id = 'L17', b, a) AS a", "if(lead_id = 'L17', a, b) AS b")
    assert len(changed_parts(rows, swapped)) == 1 < PARTS
    assert [tuple(r) for r in table_changes(rows, swapped).collect()] == [("L17", 3, 0, 3)]


def test_equal_loads_are_not_read_again(spark, tmp_path):
    rows = [("L1", None), ("L1", None), (None, "x"), ("", "")]
    spark.createDataFrame(rows, "lead_id string, a string").write.parquet(f"{tmp_path}/rows")
    stored = spark.read.parquet(f"{tmp_path}/rows")
    same, more = table_changes(stored, stored.repartition(3)), table_changes(stored, stored.union(stored.where("a = 'x'")))
    assert "parquet" not in same._jdf.queryExecution().optimizedPlan().toString() and same.collect() == []
    assert "parquet" in more._jdf.queryExecution().optimizedPlan().toString() and [tuple(r) for r in more.collect()] == [(None, 0, 1, 0)]
