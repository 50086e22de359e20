"""Toxicity by weak supervision.

Many weak voters look for single words, word stems and patterns.  A
generative label model estimates from their votes how reliable each one is
and which ones vote together, and gives every training text a posterior
probability of being toxic.  A linear classifier learns those posteriors
and scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import read_table, stored
from leadflow.llm.language import fold

WORD = re.compile(r"[^\W\d_]+")
STEMS = range(4, 9)
# General insults; each is a voter of its own, whatever the labelled rows say.
LEXICON = """idiot moron stupid dumb loser scum trash garbage worthless pathetic disgusting clown pig
bastard bitch asshole retard freak creep coward liar vermin filth idiota imbécil estúpido basura
idiote imbécile connard salaud ordure dummkopf arschloch schwein abschaum trottel""".split()
PATTERNS = {
    "insult in second person": re.compile(r"\b(?:you|u)(?: are|'re| r)? (?:an? |such an? |all )?(?:" + "|".join(LEXICON[:26]) + r")\b"),
    "wish of harm": re.compile(r"\b(?:kill yourself|go to hell|drop dead|shut up|hope you die)\b"),
    "masked letters": re.compile(r"\b[a-z]{1,2}\*{2,}[a-z]*\b"),
}
TRAIN_ROWS = 20_000  # per label
MAX_VOTERS = 500
MIN_PRECISION = 0.98
MIN_EVIDENCE = 12.0  # log likelihood ratio against chance, so that few of millions of terms pass by luck


def terms_of(text: str) -> set[str]:
    """The distinct lower-case words of a text, and the stems (``abcd*``) of the longer ones."""
    words = set(WORD.findall(text.lower()))
    stems = {w[:n] + "*" for n in STEMS for w in words if len(w) > n}
    return words | stems


def mine_terms(train: DataFrame) -> list[str]:
    """Up to MAX_VOTERS terms found mostly in toxic texts, most frequent first.

    Labels weigh as if both were equally frequent; ``train`` has ``text`` and ``toxic``.
    """
    total = {r.toxic: r["count"] for r in train.groupBy("toxic").count().collect()}
    if not total.get(0) or not total.get(1):
        return []

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found[toxic].update(terms_of(text))
            terms = list(found[0] | found[1])
            yield pd.DataFrame({"term": terms, "clean": [found[0][t] for t in terms], "bad": [found[1][t] for t in terms]})

    counts = train.mapInPandas(count, "term string, clean long, bad long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("bad").alias("bad"))
    bad, clean = (F.col("bad") + 0.5) / total[1], (F.col("clean") + 0.5) / total[0]
    usual, own = total[1] / (total[0] + total[1]), F.col("bad") / (F.col("bad") + F.col("clean"))
    evidence = F.col("bad") * F.log(own / usual) + F.when(own < 1, F.col("clean") * F.log((1 - own) / (1 - usual))).otherwise(0.0)
    top = counts.filter((F.col("bad") > 0) & (bad / (bad + clean) >= MIN_PRECISION) & (evidence >= MIN_EVIDENCE)).orderBy(F.desc("bad"), "term").limit(MAX_VOTERS)
    return [r.term for r in top.collect()]


@dataclass
class Voters:
    """Voters that each say "toxic" or abstain."""

    terms: dict[str, int]

    @classmethod
    def of(cls, mined: list[str]) -> Voters:
        return cls({t: i for i, t in enumerate(dict.fromkeys([*mined, *LEXICON]))})

    @property
    def size(self) -> int:
        return len(self.terms) + len(PATTERNS)

    def votes(self, text: str | None) -> list[int]:
        """Numbers of the voters that call the text toxic."""
        if not text:
            return []
        lower = text.lower()
        found = [self.terms[t] for t in terms_of(lower) if t in self.terms]
        return sorted(found + [len(self.terms) + i for i, p in enumerate(PATTERNS.values()) if p.search(lower)])


def label_model(votes: np.ndarray, labels: np.ndarray, texts: np.ndarray, rounds: int = 25, trust: float = 0.97) -> np.ndarray:
    """Posterior probability of toxicity of each row of the 0/1 matrix ``votes``, which stands for ``texts`` equal ones.

    Expectation maximisation for one hidden class.  ``labels`` is one more
    voter of fixed accuracy ``trust``; it anchors which class is which.
    Voters that agree beyond what the class explains share one voice: each
    one's evidence is divided by the sum of its partial correlations.
    """
    anchor = np.where(labels == 1, 1.0, -1.0) * np.log(trust / (1 - trust))
    posterior = 1 / (1 + np.exp(-anchor))
    for _ in range(rounds):
        weight = np.stack([1 - posterior, posterior]) * texts
        rate = (weight @ votes + 0.1) / (weight.sum(axis=1, keepdims=True) + 1.0)
        rest = (votes - np.stack([1 - posterior, posterior]).T @ rate) * np.sqrt(texts)[:, None]
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        together = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(together, 1)
        voice = 1 / np.where(together > 0.3, together, 0).sum(axis=1)
        yes, no = np.log(rate[1] / rate[0]), np.log((1 - rate[1]) / (1 - rate[0]))
        prior = np.log(weight[1].sum() / weight[0].sum())
        logit = np.clip(prior + anchor + votes @ (voice * (yes - no)) + (voice * no).sum(), -30, 30)
        updated = 1 / (1 + np.exp(-logit))
        if np.abs(updated - posterior).max() < 1e-4:
            break
        posterior = updated
    return posterior


def features(votes: np.ndarray) -> np.ndarray:
    """The votes, whether there is any, and a constant."""
    return np.column_stack([votes, votes.any(axis=1), np.ones(len(votes))])


def fit_linear(x: np.ndarray, target: np.ndarray, texts: np.ndarray, penalty: float = 0.5, rounds: int = 15) -> np.ndarray:
    """Weights of a logistic regression on soft targets, by Newton's method.

    No voter may speak for a clean text, so only the constant can be negative.
    """
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-2:] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (texts * (p * (1 - p) + 1e-6))[:, None]).T @ x + np.diag(ridge), x.T @ (texts * (target - p)) - ridge * w)
        before, w = w, w + step
        w[:-1] = np.maximum(w[:-1], 0)
        if np.abs(w - before).max() < 1e-6:
            break
    return w


def fit(train: DataFrame, stands_for: dict[int, float] | None = None) -> tuple[Voters, np.ndarray]:
    """Voters and classifier weights from labelled texts (columns ``text`` and ``toxic``).

    The votes of all rows come to the driver, so ``train`` must be a sample
    of bounded size.  ``stands_for`` gives for each label how many texts one
    row of the sample stands for (default 1), so that the share of toxic texts
    is that of the whole table.  Null texts count as empty and rows without a label are left
    out.  Without rows of both labels the lexicon and the patterns alone
    decide.
    """
    train = train.filter("toxic in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    total = {r.toxic: r["count"] for r in train.groupBy("toxic").count().collect()}
    voters = Voters.of(mine_terms(train))
    if not total.get(0) or not total.get(1):
        weights = np.full(voters.size + 2, 0.0)
        weights[-2:] = 4.0, -2.0
        return voters, weights

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "votes": batch["text"].map(voters.votes)})

    # Most clean texts have no vote at all: equal patterns become one row with a count.
    rows = train.mapInPandas(vote, "toxic int, votes array<int>").groupBy("toxic", "votes").count().orderBy("toxic", "votes").toPandas()
    votes = np.zeros((len(rows), voters.size), dtype=np.float32)
    for i, found in enumerate(rows["votes"]):
        votes[i, found] = 1
    texts = rows["count"].to_numpy() * rows["toxic"].map(stands_for or {0: 1.0, 1: 1.0}).to_numpy()
    return voters, fit_linear(features(votes), label_model(votes, rows["toxic"].to_numpy(), texts), texts)


def score(docs: DataFrame, text: str, voters: Voters, weights: np.ndarray) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from 0.5 on).

    Only the text counts, so equal texts get equal scores; null and empty
    texts get the score of a text without votes.  Columns of these names
    are replaced.
    """
    terms, last = weights[: voters.size], weights[-2:]

    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        found = [voters.votes(t) for t in texts]
        logit = np.array([terms[v].sum() + (last[0] if v else 0.0) + last[1] for v in found])
        return pd.Series(1 / (1 + np.exp(-np.clip(logit, -30, 30))))

    docs = docs.drop("score", "predicted").withColumn("score", rate(F.col(text)))
    return docs.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def learn_from_labels(docs: DataFrame, labels: DataFrame, max_rows: int = TRAIN_ROWS) -> tuple[Voters, np.ndarray]:
    """Fit on labelled documents outside fold 0 of 5.

    Of each label, the ``max_rows`` ids with the smallest hash are taken, and
    weigh as much as all ids of that label.
    The chosen ids are few enough to broadcast, and their texts are stored
    once for the passes of the fit.
    """
    labels = labels.filter(fold(F.col("doc_id"), 5) != 0).select("doc_id", "toxic")
    total = {r.toxic: r["count"] for r in labels.filter("toxic in (0, 1)").groupBy(F.col("toxic").cast("int").alias("toxic")).count().collect()}
    picked = [labels.filter(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows) for t in (0, 1)]
    train = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    return fit(stored(train.select("text", "toxic"), "toxicity"), {t: max(total.get(t, 0) / max_rows, 1.0) for t in (0, 1)})


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; fold 0 of 5 is held out of the learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    voters, weights = learn_from_labels(docs, read_table(spark, data_dir, "labels"))
    return score(docs, "text", voters, weights).select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")
