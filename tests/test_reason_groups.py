"""Spelling groups against a comparison of all pairs."""

import random
import unicodedata

from leadflow.functions.components import components
from leadflow.operators.reason_groups import reason_spelling_groups
from leadflow.plans import jobs
from leadflow.schemas import REASONS


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(above + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def all_pairs_groups(values):
    """{reason: (rows, group reason)} by comparing every pair of distinct texts."""
    counts = {v: values.count(v) for v in set(values)}
    fold = lambda v: unicodedata.normalize("NFC", v).strip().lower()
    texts = sorted({fold(v) for v in counts})
    group = {t: t for t in texts}
    for a in texts:
        for b in texts:
            longest = max(len(a), len(b))
            if a < b and abs(len(a) - len(b)) <= 2 and distance(a, b) <= min(2, longest // 5) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {t: new if g == old else g for t, g in group.items()}
    best = {}
    for v in sorted(counts, key=lambda v: (-counts[v], v.encode())):
        best.setdefault(group[fold(v)], v)
    return {v: (n, best[group[fold(v)]]) for v, n in counts.items()}


def found_groups(df):
    return {r.reason: (r.n_rows, r.group_reason) for r in df.collect()}


def test_random_spellings(spark):
    rng = random.Random(5)
    bases = ["abba", "abbab", "no time", "can't afford", "wants offline classes", "Other: " + "long answer " * 20, "", "é" * 9, "x" * 10]
    values = []
    for _ in range(400):
        text = list(rng.choice(bases))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            at = rng.randrange(len(text) + 1)
            text[at:at + rng.randint(0, 1)] = rng.choice(["", "q", "É", "é"])
        values.append(rng.choice(["", " "]) + "".join(text))
    rows = [(f"L{i}", *rng.sample([v, None, values[i - 1]], 3)) for i, v in enumerate(values)]
    expected = all_pairs_groups([v for row in rows for v in row[1:] if v is not None])
    assert found_groups(reason_spelling_groups(spark.createDataFrame(rows, REASONS))) == expected


def test_given_reasons(spark, odd_dir):
    values = [v for r in spark.read.parquet(f"{odd_dir}/reasons.parquet").drop("lead_id").collect() for v in r if v is not None]
    found = found_groups(jobs.reason_spelling_groups(spark, odd_dir))
    assert found == all_pairs_groups(values)
    assert len({g for v, (_, g) in found.items() if "afford" in v.lower() and len(v) < 20}) < sum("afford" in v.lower() and len(v) < 20 for v in found)


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(0, 90)] + [(200, 100), (300, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(chain, "a int, b int")).collect()))
    assert found == {i: 0 for i in range(91)} | {100: 100, 200: 100, 300: 100}
    assert components(spark.createDataFrame([], "a int, b int")).count() == 0
