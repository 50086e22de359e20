"""Common call paths against a list of all subsequences of every lead."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

from pyspark.sql import functions as F

from leadflow.operators import call_paths

COLUMNS = "call_id long, lead_id string, lead_stage string, call_reason string, logged_at timestamp"


def brute(rows):
    leads, totals, taken = {}, Counter(), {True: Counter(), False: Counter()}
    for call, lead, stage, reason, at in set(rows):
        leads.setdefault(lead, []).append((at, call, (stage, reason)))
    for calls in leads.values():
        steps = [step for _, _, step in sorted(calls, key=lambda c: c[:2])]
        stages = [stage for stage, _ in steps]
        converted = "conversion" in stages
        steps = steps[:stages.index("conversion")] if converted else steps
        totals[converted] += 1
        taken[converted].update({path for n in range(2, len(steps) + 1) for path in combinations(steps, n)})
    paths = taken[True].keys() | taken[False].keys()
    return {p: (taken[True][p], taken[False][p]) for p in paths if any(10 * taken[c][p] > totals[c] for c in (True, False))}


def found(df):
    rows = [(tuple(tuple(step) for step in r.path), (r.converted_leads, r.lost_leads)) for r in df.collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_paths_match_brute_force(spark):
    rng, start, rows = random.Random(5), datetime(2022, 3, 1), []
    for lead in range(40):
        for _ in range(14 if lead == 0 else rng.randrange(1, 8)):
            stage = rng.choice(["lead", "awareness", "awareness", None] + ["conversion"] * (lead % 3 == 0))
            rows.append((len(rows), f"L{lead}", stage, rng.choice(["intro", "intro", None]), start + timedelta(minutes=20 * rng.randrange(12))))
    rows += rows[::5]
    expected = brute(rows)
    assert len(expected) > 20 and max(map(len, expected)) > 3
    df = spark.createDataFrame(rows, COLUMNS)
    assert found(call_paths.common_call_paths(df)) == expected
    assert found(call_paths.common_call_paths(df.limit(0))) == {}


def test_condensed_sequences_hold_the_same_short_subsequences(spark):
    rng = random.Random(6)
    words = [[rng.randrange(1, 4) for _ in range(n)] for n in (0, 1, 3, 12, 25, 25)] + [[1] * 20, [1, 2] * 10]
    df = spark.createDataFrame([(w,) for w in words], "word array<int>")
    for word, short in df.select("word", call_paths.condensed(F.col("word"), 3, 3)).collect():
        held = [{s for n in range(4) for s in combinations(w, n)} for w in (word, short)]
        assert held[0] == held[1]
        assert len(short) <= 15
