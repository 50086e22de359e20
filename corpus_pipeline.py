"""Training corpus pipeline: filter, deduplicate, redact, mix and encode documents.

Each stage takes the session, the documents that the stage before it kept,
and the folder with the other tables.  All but the last return documents
with the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import mixing, secrets, similarity, tokens, toxicity
from leadflow.llm.common import read_table, stored, words_of


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject; null texts stay."""
    voters, weights = toxicity.learn_from_labels(docs, read_table(spark, data_dir, "labels"))
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))  # so that no column is taken for a score
    return toxicity.score(rows, "text", voters, weights).filter("predicted = 0").select("row.*")


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in ``__row``, since ids can be missing or repeated.

    They are stored with it, so every later read sees the same numbers.
    """
    return stored(docs.withColumn("__row", F.monotonically_increasing_id()), "pipeline")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies (five-word shingles, 0.8).

    One without an id stays only if no other of its group has one.
    """
    rows = numbered(docs)
    groups = stored(similarity.similarity_components(rows, "__row", "text").select("__row", "component_id"), "pipeline")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__row"))
    kept = groups.join(rows.select("__row", "doc_id"), "__row").groupBy("component_id").agg(first.alias("first")).select("first.__row")
    return rows.join(groups.join(kept, "__row", "left_anti"), "__row", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with each secret in their text replaced by a mark, and ``n_chars``, if there, set to the new length."""
    clean = docs.withColumn("text", secrets.redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn to the target weights; one that is read in several epochs comes several times."""
    rows, text = numbered(docs), F.coalesce("text", F.lit(""))
    meta = rows.select("__row", F.xxhash64("doc_id", "text").alias("__key"), mixing.document_domain(F.length(text)).alias("domain"),
                       "lang", "source", F.size(words_of(text)).alias("n_tokens"))
    drawn = mixing.mix(stored(meta, "pipeline"), "n_tokens", "__key").groupBy("__row").agg(F.max("epoch").alias("__epochs"))
    return rows.join(drawn, "__row").withColumn("__epoch", F.explode(F.sequence(F.lit(1), "__epochs"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with its id, language and source."""
    return tokens.encode_texts(docs, "text", tokens.read_model()).select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each one's result is stored before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline")
    return docs
