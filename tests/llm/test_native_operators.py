"""Quality rules, Hilbert shards and source mixing against brute force on small made-up rows."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from leadflow.llm import mixing, quality, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts: empty, repeated lines, repeated phrases, menus, odd white space.
TEXTS = [
    None, "", " \t\n", "one", "a b c d e a b c d e f", "x x x x x x x x x x x x",
    "Home | About | Blog | Contact\nThe quick brown fox jumps over the lazy dog today. It ran far away.",
    "same line here.\nsame line here.\n\n\nsame line here.\nother words follow in this one now.",
    "a b\u000bc　d e\r\nf é漢字 🎉 #tag* 5%", "word " * 3000 + "end.",
    "The first sentence has many different words in it. " + "Another one follows with more of them. " * 2,
]


def repeated(words):
    grams = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    hit = {j for i in range(len(words) - 4) if grams[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    return len(hit)


def test_quality_measures_match_brute_force(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], None)], "doc_id long, text string, n_words string")
    rows = quality.clean_lines(df).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        text = r.text or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        n, rep = len(words), repeated(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), rep), text[:50]
        assert r.base_failed == (n < 10 or 100 * rep > 20 * n)
        assert not (r.kept and r.base_failed)


def test_menu_lines_go_and_prose_stays(spark):
    df = spark.createDataFrame([(0, TEXTS[6]), (1, "Home | About | Blog | Contact | Help | More | Links | Team | Jobs | News\nIt ran.")], "doc_id long, text string")
    menu, only_menu = quality.clean_lines(df).orderBy("doc_id").collect()
    assert menu.kept and menu.clean_text.startswith("The quick")
    assert not only_menu.kept


def test_empty_tables(spark):
    assert quality.clean_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert sharding.hilbert_shards(spark.createDataFrame([], "doc_id long, lang string"), ["lang", "doc_id"], 4, ["doc_id"]).count() == 0
    assert mixing.mix(spark.createDataFrame([], "doc_id long, domain string, lang string, source string, n long"), "n", "doc_id").count() == 0


def test_hilbert_curve_steps_to_neighbours(spark):
    cells = spark.range(8).select(F.col("id").cast("int").alias("x"))
    grid = cells.crossJoin(cells.withColumnRenamed("x", "y")).crossJoin(cells.withColumnRenamed("x", "z"))
    rows = grid.withColumn("h", sharding.hilbert_index([F.col("x"), F.col("y"), F.col("z")], 3)).orderBy("h").collect()
    assert [r.h for r in rows] == list(range(512))
    assert all(abs(a.x - b.x) + abs(a.y - b.y) + abs(a.z - b.z) == 1 for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("n", [5, 24, 1001])
def test_shards_differ_by_one_row_and_have_gapless_slots(spark, n):
    rows = [(i // 2 if i % 7 else None, ["en", "de", None][i % 3] if i % 2 else "en", f"site{i % 13}", i % 50, "old") for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, source string, size int, shard string")
    out = sharding.hilbert_shards(df, ["lang", "source", "size"], 24, ["doc_id"], rows_per_split=50).collect()
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    counts = [len(slots[s]) for s in range(24)]
    assert sum(counts) == n and max(counts) - min(counts) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    ends = sorted((r.shard, r.slot, r.curve) for r in out)
    assert [c for _, _, c in ends] == sorted(c for _, _, c in ends)


def fill(budget, rooms, weights):
    """Reference water-filling: raise a common level in small steps of exhausted children."""
    given, open_ = [0.0] * len(rooms), set(range(len(rooms)))
    while open_ and budget > 1e-9:
        level = min([(rooms[i] - given[i]) / weights[i] for i in open_] + [budget / sum(weights[i] for i in open_)])
        for i in open_:
            given[i] += level * weights[i]
        budget -= level * sum(weights[i] for i in open_)
        open_ = {i for i in open_ if rooms[i] - given[i] > 1e-9}
    return given


def test_budgets_pass_shortages_to_siblings_first(spark):
    rows = [("a", "en", "s1", 10), ("a", "en", "s2", 500), ("a", "de", "s1", 40), ("b", "en", "s1", 300), ("b", "fr", "s9", 5), ("c", "en", "s1", 1)]
    weights = {"domain": {"a": 3.0}, "lang": {"en": 2.0}, "source": {"s2": 0.5}}
    got = {r[:3]: r.budget for r in mixing.leaf_budgets(spark.createDataFrame(rows, "domain string, lang string, source string, tokens long"), 700, weights, 2).collect()}
    w = lambda level, value: weights[level].get(value, 1.0)
    room = lambda *p: 2 * sum(r[3] for r in rows if r[:len(p)] == p)
    want, todo = {}, [((), 700.0)]
    while todo:
        path, budget = todo.pop()
        if len(path) == 3:
            want[path] = budget
            continue
        names = sorted({r[len(path)] for r in rows if r[:len(path)] == path})
        todo += [((*path, n), b) for n, b in zip(names, fill(budget, [room(*path, n) for n in names], [w(mixing.LEVELS[len(path)], n) for n in names]))]
    assert got == pytest.approx(want)


def test_mix_reads_epochs_and_a_seeded_prefix(spark):
    docs = [(i if i else None, "d", "en" if i % 3 else None, "hot" if i % 4 else "cold", 1 + i % 9, "x") for i in range(600)]
    df = spark.createDataFrame(docs, "doc_id long, domain string, lang string, source string, n long, epoch string")
    rows = mixing.mix(df, "n", "doc_id", weights={"source": {"cold": 6.0}}).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(df.repartition(5), "n", "doc_id", weights={"source": {"cold": 6.0}}).collect()))
    supply, taken = Counter(), Counter()
    for d in docs:
        supply[d[2] or "", d[3]] += d[4]
    for r in rows:
        taken[r.lang, r.source] += r.n
    budgets = mixing.leaf_budgets(spark.createDataFrame([("d", *k, v) for k, v in supply.items()], "domain string, lang string, source string, tokens long"),
                                  None, {"source": {"cold": 6.0}}, mixing.MAX_EPOCHS).collect()
    for b in budgets:
        assert b.budget - 9 <= taken[b.lang, b.source] <= b.budget + 1e-3
    # A document is read in epoch n only if it is read in every epoch before.
    reads = defaultdict(set)
    for r in rows:
        reads[r.doc_id].add(r.epoch)
    assert all(v == set(range(1, len(v) + 1)) for v in reads.values())


@pytest.mark.parametrize("seed", range(3))
def test_mix_with_long_documents(spark, seed):
    leaf = lambda source, sizes: [(f"{source}{i}", "d", "en", source, n) for i, n in enumerate(sizes)]
    # One document holds half of a source, and another source is a single document slightly above its share.
    docs = leaf("half", [500] + [5] * 100) + leaf("single", [606]) + leaf("small", [2] * 2000)
    df = spark.createDataFrame(docs, "doc_id string, domain string, lang string, source string, n long")
    taken = Counter()
    for r in mixing.mix(df, "n", "doc_id", budget=1800, max_epochs=1, seed=seed).collect():
        taken[r.source] += r.n
    assert taken["single"] == 606 and abs(taken["half"] - 600) <= 250
    # What the long document leaves unfilled goes to the source that has documents left.
    assert taken["small"] >= 599 and taken["small"] >= 1800 - 606 - taken["half"] - 2


def test_unfilled_budget_of_an_only_child_goes_to_the_next_branch(spark):
    docs = [(0, "a", "en", "s", 1000)] + [(i, "b", "en", "s", 1) for i in range(1, 1001)]
    df = spark.createDataFrame(docs, "doc_id long, domain string, lang string, source string, n long")
    rows = mixing.mix(df, "n", "doc_id", budget=800, weights={"domain": {}}, max_epochs=1).collect()
    assert {r.domain for r in rows} == {"b"} and len(rows) == 800
