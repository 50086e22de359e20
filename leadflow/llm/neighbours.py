"""Approximate nearest neighbours by inner product with an inverted multi-index.

Both halves of the vectors are quantised separately, so k centroids per
half give k * k cells.  A query visits the cells in the order of the
summed closeness of their two centroids, taken from a heap, until they
hold a set share of all rows; the rows of the visited cells are reranked
with exact inner products.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.common import read_table, stored

CENTROIDS = 32
FIT_ROWS = 20_000
BLOCK_ROWS = 8_192


def usable(vector: Column) -> Column:
    """True for vectors that are neither null nor zero and hold only finite numbers."""
    bad = F.exists(vector, lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_centroids(sample: np.ndarray, k: int, rounds: int = 10, seed: int = 5) -> list[np.ndarray]:
    """k-means centroids of the first and of the second half of the sampled vectors."""
    rng = np.random.default_rng(seed)
    out = []
    for part in np.split(sample, [sample.shape[1] // 2], axis=1):
        distinct = np.unique(part, axis=0)
        centres = distinct[rng.choice(len(distinct), min(k, len(distinct)), replace=False)].copy()
        for _ in range(rounds):
            nearest = nearest_centroid(part, centres)
            for c in range(len(centres)):
                if (nearest == c).any():
                    centres[c] = part[nearest == c].mean(axis=0)
        out.append(centres)
    return out


def nearest_centroid(part: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * part @ centres.T, axis=1)


def cells_to_visit(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: int) -> np.ndarray:
    """Mark the (i, j) cells of largest ``first[i] + second[j]`` that together hold ``wanted`` rows.

    The heap holds the border of the visited region: a pair enters it once
    its better neighbours in both orders have been taken.
    """
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    x, y = first[a].tolist(), second[b].tolist()
    rows = counts[np.ix_(a, b)].tolist()
    visited = np.zeros((len(a), len(b)), dtype=bool)
    done = [0] * len(a)  # pairs taken from each row of the grid
    heap, seen = [(-(x[0] + y[0]), 0, 0)], 0
    while heap and seen < wanted:
        _, i, j = heapq.heappop(heap)
        visited[a[i], b[j]] = True
        seen += rows[i][j]
        done[i] = j + 1
        if j + 1 < len(b) and (i == 0 or done[i - 1] > j + 1):
            heapq.heappush(heap, (-(x[i] + y[j + 1]), i, j + 1))
        if i + 1 < len(a) and done[i + 1] == j:
            heapq.heappush(heap, (-(x[i + 1] + y[j]), i + 1, j))
    return visited


def nearest(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int = 20, visit_share: float = 0.6,
            centroids: int = CENTROIDS, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Each query's ``k`` nearest other rows: query_id, rank (from 1), ``key``, score.

    Only the centroids are fitted on a sample of about ``fit_rows`` rows;
    every usable row is indexed.  ``visit_share`` is the share of all rows
    that the visited cells hold: vectors without any cluster structure need
    more than half for a recall of 0.9, clustered ones far less.  Ties go to
    the smaller key.  Rows without a key, rows whose vector is null, zero,
    not finite or of another length than most, take no part; rows with the
    query's own key are not its neighbours.  An empty table gives an empty
    result.
    """
    spark = vectors.sparkSession
    schema = f"query_id long, {key} long, score double"
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("is_query"))
    rows = rows.filter(F.col("id").isNotNull() & usable(F.col("v")))
    sizes = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    ranked = lambda found: found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", key, "score")
    if sizes is None:
        return ranked(spark.createDataFrame([], schema))
    total, half = sizes["count"], sizes["d"] // 2
    rows = rows.filter(F.size("v") == sizes["d"])
    chosen = F.shiftrightunsigned(F.xxhash64("id"), 11) < int(min(1.0, fit_rows / total) * 2**53)
    sample = rows.filter(chosen).select("v").limit(2 * fit_rows).toPandas()["v"]
    sample = np.stack(sample.to_numpy()) if len(sample) else np.stack([r.v for r in rows.select("v").limit(centroids).collect()])
    centres = fit_centroids(sample, centroids)

    def quantise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                v = np.stack(batch["v"].to_numpy())
                yield batch.assign(c1=nearest_centroid(v[:, :half], centres[0]), c2=nearest_centroid(v[:, half:], centres[1]))

    indexed = stored(rows.mapInPandas(quantise, "id long, v array<double>, is_query boolean, c1 int, c2 int"), "neighbours")
    counts = np.zeros((len(centres[0]), len(centres[1])), dtype=np.int64)
    for r in indexed.groupBy("c1", "c2").count().collect():  # at most centroids ** 2 rows
        counts[r.c1, r.c2] = r["count"]
    wanted = max(int(np.ceil(visit_share * total)), k + 1)

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            v = np.stack(batch["v"].to_numpy())
            first, second = v[:, :half] @ centres[0].T, v[:, half:] @ centres[1].T
            for i, (query, vec) in enumerate(zip(batch["id"], batch["v"])):
                visited = cells_to_visit(first[i], second[i], counts, wanted)
                c1 = np.flatnonzero(visited.any(axis=1))
                yield pd.DataFrame({"id": query, "v": [vec] * len(c1), "c1": c1, "cells": [np.flatnonzero(visited[c]) for c in c1]})

    # Blocks of bounded size: rows of one c1 are split, and so are the queries that meet them.
    queries = indexed.filter("is_query").select("id", "v")
    query_splits = max(1, -(-queries.count() // BLOCK_ROWS))
    splits = F.get(F.array(*[F.lit(max(1, -(-int(n) // BLOCK_ROWS))) for n in counts.sum(axis=1)]), F.col("c1"))
    probes = queries.mapInPandas(plan, "id long, v array<double>, c1 int, cells array<int>").withColumns(
        {"part": F.explode(F.sequence(F.lit(0), splits - 1)), "side": F.pmod(F.xxhash64("id"), F.lit(query_splits)).cast("int")})
    entries = indexed.select("id", "v", "c1", "c2", F.pmod(F.xxhash64("id", F.lit(1)), splits).cast("int").alias("part"),
                             F.explode(F.sequence(F.lit(0), F.lit(query_splits - 1))).alias("side"))

    def rerank(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            right = right.sort_values("id")
            ids, c2, v = right["id"].to_numpy(), right["c2"].to_numpy(), np.stack(right["v"].to_numpy())
            for query, vec, cells in zip(left["id"], left["v"], left["cells"]):
                rows = np.flatnonzero(np.isin(c2, cells) & (ids != query))
                # einsum adds the terms of every pair in the same order, so equal vectors tie exactly.
                score = np.einsum("ed,d->e", v[rows], np.asarray(vec))
                best = np.argsort(-score, kind="stable")[:k]
                found.append(pd.DataFrame({"query_id": query, key: ids[rows[best]], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], key: [], "score": []})

    keys = ["c1", "part", "side"]
    return ranked(probes.groupBy(*keys).cogroup(entries.groupBy(*keys)).applyInPandas(rerank, schema))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, "vec_id", "embedding", F.col("vec_id") % 20 == 0)
