"""k-means over vectors cut into column blocks, in exact integer arithmetic.

Every task works on one block of columns and needs only that slice of the
centroids, so neither vectors nor centroids have to fit one worker whole.
The blocks' partial distances are added up per vector, the nearest centroid
is taken, and each block then moves its own slice of the centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import read_table, stored

BLOCKS = 4
CHUNK_ROWS = 2048  # vectors whose block is one record
CHUNKS_PER_TASK = 16
LARGEST = 2**27  # squared distances of larger integers might not fit 64 bits


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer rows and centroids."""
    peak = max(np.abs(x).max(initial=0), np.abs(centres).max(initial=0))
    if 4 * x.shape[1] * int(peak) ** 2 < 2**53:  # doubles hold every sum exactly, and multiply faster
        x, centres = x.astype(np.float64), centres.astype(np.float64)
    return ((x**2).sum(axis=1)[:, None] - 2 * (x @ centres.T) + (centres**2).sum(axis=1)).astype(np.int64)


def cluster(vectors: DataFrame, key: str, vector: str, n_columns: int, k: int, rounds: int, scale: int = 256, seed: int = 2,
            blocks: int = BLOCKS) -> DataFrame:
    """Assign every vector to one of ``k`` clusters: ``key``, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Components become the integers floor(scale * x).  The first centroids
    are the vectors with the smallest sha256 of ``seed:key``.  Each round
    assigns every vector to the nearest centroid (ties: the smaller number)
    and moves non-empty centroids to floor(sum / count); a last assignment
    follows.  Distances are squared, inertia is their sum.

    Left out are rows without a key and vectors that are null, of another
    length than ``n_columns``, or hold a null, non-finite or huge component
    (beyond 2**27 / scale).  Fewer vectors than ``k`` make fewer clusters;
    repeated rows count each time; an empty table gives an empty result.
    Other columns are left out, so their names cannot clash.
    """
    spark, sc = vectors.sparkSession, vectors.sparkSession.sparkContext
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    usable = F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x * scale) < LARGEST), F.lit(False)))
    rows = rows.filter(F.col("id").isNotNull() & (F.size("v") == n_columns) & usable)
    rows = rows.select("id", F.transform("v", lambda x: F.floor(x * scale).cast("int")).alias("x"))
    chosen = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(chosen, "x").limit(k).collect()
    schema = f"{key} long, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], schema + ", cluster_inertia long, inertia long, centroid_sha256 string")
    centres = np.array([r.x for r in first], dtype=np.int64)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for i in range(0, len(batch), CHUNK_ROWS):
                part = batch[i:i + CHUNK_ROWS]
                columns = np.array_split(np.stack(part["x"].to_numpy()).astype(np.int32), blocks, axis=1)
                ids = part["id"].to_numpy(dtype=np.int64).tobytes()
                yield pd.DataFrame({"chunk": chunk, "block": range(blocks), "x": [c.tobytes() for c in columns], "ids": [ids] + [None] * (blocks - 1)})
                chunk += 1

    cuts = stored(rows.mapInPandas(cut, "chunk long, block int, x binary, ids binary"), "clustering")
    spread = max(1, -(-cuts.count() // (blocks * CHUNKS_PER_TASK)))
    parts, widths = blocks * spread, [len(c) for c in np.array_split(np.arange(n_columns), blocks)]

    def place(name: tuple[int, int]) -> int:
        """Partition of a (block, chunk): one that holds no other block."""
        return name[0] * spread + hash(name[1]) % spread

    def matrix(row) -> tuple[tuple[int, int], np.ndarray]:
        return (row.block, row.chunk), np.frombuffer(row.x, dtype=np.int32).reshape(-1, widths[row.block]).astype(np.int64)

    # One shuffle brings each column block together; every round reads its files again.
    shards = cuts.select("chunk", "block", "x").rdd.map(matrix).partitionBy(parts, place)

    def assign(centres: np.ndarray):
        """Per chunk, the nearest centroid and the distance of each vector."""
        slices = [sc.broadcast(c) for c in np.array_split(centres, blocks, axis=1)]  # k * n_columns numbers in all
        partial = shards.map(lambda s: (s[0][1], distances(s[1], slices[s[0][0]].value)))
        return partial.reduceByKey(np.add, parts).mapValues(lambda d: (d.argmin(axis=1).astype(np.int32), d.min(axis=1)))

    def block_sums(group) -> tuple[int, np.ndarray]:
        """Sum and, in the last column, number of the vectors of each cluster."""
        (block, _), values = group
        x, labels = sorted(values, key=lambda v: -v.ndim)
        sums = np.zeros((len(first), x.shape[1] + 1), dtype=np.int64)
        np.add.at(sums, labels, np.column_stack([x, np.ones(len(x), dtype=np.int64)]))
        return block, sums

    for _ in range(rounds):
        labels = assign(centres).flatMap(lambda r: [((b, r[0]), r[1][0]) for b in range(blocks)]).partitionBy(parts, place)
        sums = shards.union(labels).groupByKey(parts, place).map(block_sums).reduceByKey(np.add, blocks)
        old = np.array_split(centres, blocks, axis=1)
        moved = sums.map(lambda s: (s[0], np.where(s[1][:, -1:] > 0, s[1][:, :-1] // np.maximum(s[1][:, -1:], 1), old[s[0]]))).collectAsMap()
        centres = np.concatenate([moved[b] for b in range(blocks)], axis=1)

    near = assign(centres).map(lambda r: (r[0], r[1][0].tobytes(), r[1][1].tobytes()))
    near = spark.createDataFrame(near, "chunk long, clusters binary, distances binary")

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                yield pd.DataFrame({key: np.frombuffer(r.ids, np.int64), "cluster": np.frombuffer(r.clusters, np.int32), "distance": np.frombuffer(r.distances, np.int64)})

    found = cuts.filter("block = 0").select("chunk", "ids").join(near, "chunk")
    found = stored(found.select("ids", "clusters", "distances").mapInPandas(unpack, schema), "clustering")
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    marks = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    facts = [(c, inertia[c], sum(inertia.values()), marks[c]) for c in inertia]  # at most k rows
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 components, among 40, after 5 rounds."""
    return cluster(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", n_columns=64, k=40, rounds=5)
