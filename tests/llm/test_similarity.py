"""Similarity components against all pairs of small made-up texts and of the sample documents."""

import random
import re

import pytest
from pyspark.sql import functions as F

from leadflow.llm import similarity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def brute(rows, width, percent):
    sets = {}
    for i, text in rows:
        w = WORD.findall(lower(text or ""))
        sets[i] = {tuple(w[j:j + width]) for j in range(len(w) - width + 1)} if len(w) >= width else ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            x, y = sets[a], sets[b]
            if min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)) and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


def edited(words, n, rng):
    out = list(words)
    for _ in range(n):
        out[rng.randrange(len(out))] = f"w{rng.randrange(9)}"
    return " ".join(out)


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_components_match_all_pairs(spark, width, percent):
    rng = random.Random(width)
    rows = [(0, None), (1, ""), (2, "\t \n"), (3, "one two"), (4, "ONE  two"), (5, "É two"), (6, "é two"), (7, "a a a a a a a a"), (8, "a a a a a a")]
    passage = " ".join(f"p{i}" for i in range(30))
    for base in range(6):  # groups of near copies whose edits add up along chains
        words = [f"b{base}x{i}" for i in range(rng.choice([40, 90, 200]))]
        for _ in range(25):
            if rng.random() < 0.4:
                words = edited(words, 1, rng).split()
            rows.append((len(rows), edited(words, rng.randrange(4), rng)))
    rows += [(len(rows) + i, f"{passage} {' '.join(f'u{i}y{j}' for j in range(rng.choice([2, 5, 60])))}") for i in range(40)]
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similarity_components(df, "doc_id", "text", width, percent).collect()}
    assert got == brute(rows, width, percent)


def test_repeated_rows_and_missing_ids(spark):
    df = spark.createDataFrame([(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (None, "z y x"), (3, "other words of the same id"), (9, "a b c d e f")], "doc_id long, text string")
    got = sorted(similarity.similarity_components(df, "doc_id", "text").collect(), key=str)
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("3", "3")] * 3 + [("9", "3"), ("None", "3"), ("None", "None")]
    assert similarity.similarity_components(df.limit(0), "doc_id", "text").count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.range(60).select(F.col("id").alias("x"), (F.col("id") + 1).alias("y"))
    assert {r.label for r in similarity.components(edges).collect()} == {0}


def test_sample_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.document_components(spark, sf001).collect()}
    assert got == brute(rows, 3, 90)


def test_sets_with_a_common_passage_are_not_compared(spark, monkeypatch):
    """Only near copies have their whole sets stored, however many texts hold the same passage."""
    rng = random.Random(1)
    passage = " ".join(f"p{i}" for i in range(150))
    # Made-up texts: almost half of each is the common passage; the last one nearly repeats the first.
    texts = [f"{passage} {' '.join(f'u{n}y{j}' for j in range(rng.randrange(180, 220)))}" for n in range(60)]
    texts.append(texts[0] + " more")
    whole = []

    def counted(df, job, write=similarity.stored):
        out = write(df, job)
        if "shingles" in out.columns:
            whole.append(out.count())
        return out

    monkeypatch.setattr(similarity, "stored", counted)
    got = similarity.similarity_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text", 3, 90)
    assert {r.doc_id: r.component_id for r in got.collect()} == {n: n % 60 for n in range(61)}
    assert whole == [2]


@pytest.mark.parametrize("percent", [40, 80, 90, 100])
def test_similar_sets_share_the_needed_parts(spark, percent):
    """Sets that differ as much as the threshold allows have enough equal parts, for every size."""
    rng = random.Random(percent)
    pairs = []
    for size in range(1, 140):
        s = [rng.randrange(-2**63, 2**63) for _ in range(size)]
        changes = size * (100 - percent) // percent
        pairs.append((sorted(s), sorted(s + [rng.randrange(-2**63, 2**63) for _ in range(changes)])))
        kept = -(-2 * size * percent // (100 + percent))  # two sets of this size may have so few in common
        pairs.append((sorted(s), sorted(s[:kept] + [rng.randrange(-2**63, 2**63) for _ in range(size - kept)])))
    df = spark.createDataFrame(pairs, "a array<long>, b array<long>")
    for r in df.select(similarity.set_parts(F.col("a"), percent).alias("a"), similarity.set_parts(F.col("b"), percent).alias("b")).collect():
        a, b = ({p for cut in side for p in cut.parts} for side in r)
        assert all(len(a & b) >= min(cut.needed for cut in side) for side in r)
