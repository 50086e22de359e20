"""The corpus pipeline on the sample documents and on odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, sf001), "test")
        counts.append(docs.count())
        if name != "tokens":
            assert docs.columns == columns
        if name == "secrets":
            assert docs.filter("text like '%[secret]%'").count() > before.filter("text like '%[secret]%'").count()
    assert counts[0] > counts[1] > counts[2] == counts[3] and counts[4] == counts[5]
    assert counts[2] > 0.8 * counts[0]
    assert docs.filter("n_tokens > 0").count() > 0.9 * counts[5]


@pytest.mark.parametrize("rows", [0, 6])
def test_stages_take_odd_rows(spark, sf001, rows):
    # Made-up rows with nulls in every column, repeated rows and an empty text.
    data = [(None, None, None, None, None), (1, None, "en", "s", 3), (2, "", None, "s", 0), (3, "a b", "en", None, 3), (3, "a b", "en", None, 3), (None, "x y z", "en", "s", 5)]
    docs = spark.createDataFrame(data[:rows], "doc_id long, text string, lang string, source string, n_chars long").withColumn("label", F.lit("x"))
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "test")
    assert docs.count() >= min(rows, 1)


def test_no_document_is_lost_for_lack_of_a_unique_id(spark, sf001):
    # Made-up texts: missing ids, an id shared by a copy and another text, and a row that comes twice.
    data = [(None, "alone without an id at all"), (None, "one more that has no id"), (1, "a b c d e f g"), (2, "a b c d e f g"), (2, "quite another text under this id"),
            (3, "the same row comes two times"), (3, "the same row comes two times"), (None, "a b c d e f g")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in data], "doc_id long, text string, lang string, source string, n_chars long")
    want = sorted(map(str, [data[i] for i in (0, 1, 2, 4, 5)]))
    kept = corpus_pipeline.stored(corpus_pipeline.drop_near_copies(spark, docs, sf001), "test")
    assert sorted(str((r.doc_id, r.text)) for r in kept.collect()) == want
    # The budget is that of all documents, so each is read once.
    assert sorted(str((r.doc_id, r.text)) for r in corpus_pipeline.mix_sources(spark, kept, sf001).collect()) == want


def test_stages_keep_extra_columns(spark, sf001):
    # Made-up documents whose own columns are named like a score, and which have no length.
    docs = spark.createDataFrame([(1, "a plain text", 7.0, 0.5), (2, "token = abcdefghijkl1234", 8.0, None)], "doc_id long, text string, score double, predicted double")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.redact_secrets):
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "test")
    assert docs.columns == ["doc_id", "text", "score", "predicted"]
    assert sorted((r.doc_id, r.score, r.predicted) for r in docs.collect()) == [(1, 7.0, 0.5), (2, 8.0, None)]
