"""Conversation repair against a search through all edits."""

import random
import re
from itertools import product

from leadflow.llm import conversations as c

FAULTS = ["", "", "blank", "duplicate", "truncated"]
PATTERN = re.compile("(s?(ua)+)?")


def all_repairs(rows):
    """(cost, initials of the edits, resulting roles) of every repair with up to two insertions in a place."""
    gaps = [("I" * n, roles, 3 * n) for n in range(3) for roles in map("".join, product("ua", repeat=n))]
    found = [(0, "", "")]
    for initial, fault in rows:
        extra = 3 if fault == "truncated" else 0
        options = [("D", "", 4)]
        if fault not in ("blank", "duplicate"):
            options += [("K", initial, extra), ("R", "u", 3 + extra), ("R", "a", 3 + extra)]
        found = [(cost + a + b, edits + gap + edit, roles + new + role)
                 for cost, edits, roles in found for gap, new, a in gaps for edit, role, b in options
                 if re.fullmatch("s?(ua)*u?", roles + new + role)]
    return [(cost + a, edits + gap, roles + new) for cost, edits, roles in found for gap, new, a in gaps if PATTERN.fullmatch(roles + new)]


def test_edits_equal_an_exhaustive_search():
    rng = random.Random(3)
    for n in [1, 2, 3, 4] * 60:
        rows = [(rng.choice("ssuuaat"), rng.choice(FAULTS)) for _ in range(n)]
        cost, edits, _ = min(all_repairs(rows))
        found = c.edits_of(rows, c.START, c.best_end([c.row_move(*r) for r in rows]), True)
        assert "".join(e for e, _ in found) == edits, rows


def test_chunks_give_the_same_edits_as_the_whole(spark, monkeypatch):
    """A made-up conversation far longer than a chunk, beside short ones and one without an id."""
    rng = random.Random(8)
    turns = [(conv, rng.choice([None, i, i]), rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(["Fine.", "Yes", " ", None, f"Text {i}!"]), "x")
             for conv, n in [(1, 3), (2, 400), (3, 1), (None, 40), (2**60, 5)] for i in range(n)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, edits string").repartition(3)
    results = []
    for bits in (4, 20):
        monkeypatch.setattr(c, "CHUNK_BITS", bits)
        results.append({r.conv_id: r.asDict(True) for r in c.reports(c.repair(df)).collect()})
    assert results[0] == results[1] and len(results[0]) == 5
    for conv, report in results[0].items():
        rows = sorted([(-1 if t is None else t, r or " ", x or " ") for i, t, r, x, _ in turns if i == conv])
        seen, kinds = set(), []
        for _, role, text in rows:
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else "" if text[-1] in ".!?" else "truncated"
            seen.add((role, text))
            kinds.append((role[0], fault))
        known = [t for t, *_ in rows if t >= 0]
        assert report["gaps"] == (max(known) - min(known) + 1 - len(set(known)) if known else 0)
        assert [report[f] for f in ("blank", "duplicate", "truncated")] == [sum(k[1] == f for k in kinds) for f in ("blank", "duplicate", "truncated")]
        assert report["illegal"] == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(kinds, kinds[1:]))
        assert PATTERN.fullmatch("".join(t["role"][0] for t in report["turns"]))
        if len(kinds) <= 5:
            assert (report["cost"], report["audit"]) == min(all_repairs(kinds))[:2]


def test_empty_table(spark):
    assert c.reports(c.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
