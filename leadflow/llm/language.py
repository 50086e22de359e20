"""Language of a text by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import read_table

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
CHUNK = 1 << 18  # characters hashed at once

_letters: list[np.ndarray] = []


def letter_table() -> np.ndarray:
    """For each code point: itself if it is a letter, else a space; built once per process."""
    if not _letters:
        codes = np.arange(0x110000, dtype=np.uint32)
        is_letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
        _letters.append(np.where(is_letter, codes, 32).astype(np.uint32))
    return _letters[0]


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all character n-grams of the lower-cased text, other characters read as spaces.

    A text of any length is hashed in chunks that overlap, so each n-gram counts once.
    """
    longest = max(ORDERS)
    for start in range(0, len(text), CHUNK):
        piece = text[start:start + CHUNK + longest - 1].lower()
        codes = letter_table()[np.frombuffer(piece.encode("utf-32-le", "replace"), dtype=np.uint32)].astype(np.uint64)
        mixed = np.zeros(len(codes), dtype=np.uint64)
        for n in ORDERS:
            size = min(len(codes) - n + 1, CHUNK)
            if size <= 0:
                break
            mixed = (mixed[:size] if n > 1 else mixed) * np.uint64(0x9E3779B97F4A7C15)
            mixed = mixed[:size] + codes[n - 1:n - 1 + size] + np.uint64(n)
            blank = (codes[:size] == 32) & (codes[n - 1:n - 1 + size] == 32)
            yield ((mixed * np.uint64(0xFF51AFD7ED558CCD)) >> np.uint64(48)).astype(np.int64)[~blank]


def fit(train: DataFrame, text: str, label: str) -> tuple[list[str], np.ndarray]:
    """Labels and their log-probability matrix (BUCKETS x labels).

    Learns from every row that has a text and a label, so a rare language
    is known however large the table is; the n-grams are counted in Spark,
    one sparse count per task.
    """
    train = train.filter(F.col(label).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(label).cast("string").alias("label"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, name in zip(batch["text"], batch["label"]):
                own = totals.setdefault(name, np.zeros(BUCKETS, dtype=np.int64))
                for buckets in ngram_buckets(value):
                    own += np.bincount(buckets, minlength=BUCKETS)
        for name, own in totals.items():
            hit = np.flatnonzero(own)
            yield pd.DataFrame({"label": name, "bucket": hit, "n": own[hit]})

    counts = train.mapInPandas(count, "label string, bucket int, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    labels = sorted(counts["label"].unique())
    matrix = np.full((BUCKETS, len(labels)), 0.5)
    matrix[counts["bucket"], np.searchsorted(labels, counts["label"]) if len(labels) else []] += counts["n"]
    return labels, np.log(matrix / matrix.sum(axis=0)) if labels else matrix


def detect(docs: DataFrame, text: str, labels: list[str], log_prob: np.ndarray) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the posterior probability of that language.

    A text that is null or has no letter gets ``und`` and 0; so does every
    text when nothing was learned.  All labels are equally likely
    beforehand.  Equal texts get equal results.
    """
    model = docs.sparkSession.sparkContext.broadcast(log_prob)  # BUCKETS rows, one column per language

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = [], []
        for value in texts:
            if value is None or not labels or not any(map(str.isalpha, value)):
                names.append("und")
                scores.append(0.0)
                continue
            total = np.zeros(len(labels))
            for buckets in ngram_buckets(value):
                total += model.value[buckets].sum(axis=0)
            odds = np.exp(total - total.max())
            names.append(labels[int(odds.argmax())])
            scores.append(float(odds.max() / odds.sum()))
        return pd.DataFrame({"lang_pred": names, "score": scores})

    found = docs.drop("lang_pred", "score").withColumn("__found", predict(F.col(text)))
    return found.withColumns({"lang_pred": F.col("__found.lang_pred"), "score": F.col("__found.score")}).drop("__found")


def fold(key: Column, n: int) -> Column:
    """Fold 0 to n - 1 of a row by the checksum of its id as text; null ids fall into fold 0."""
    return F.crc32(F.encode(F.coalesce(key.cast("string"), F.lit("")), "UTF-8")) % n


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; fold 2 of 4 is held out of the learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", (fold(F.col("doc_id"), 4) == 2).alias("held_out"))
    labels, log_prob = fit(docs.filter(~F.col("held_out")), "text", "lang")
    return detect(docs.drop("lang"), "text", labels, log_prob).select("doc_id", "held_out", "lang_pred", "score")
