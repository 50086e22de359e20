"""Connected components of a graph given as pairs of linked values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.config import new_run_dir
from leadflow.sources.committed import read_unit, write_once


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every value in the columns a and b of ``links``.

    Each round gives a node the smallest label among its neighbours and
    then that label's own label, so a long chain takes few rounds.  Rounds
    are stored, so the plan does not grow and a lost executor costs one.
    """
    spark, run = links.sparkSession, new_run_dir(links.sparkSession, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        write_once(df, f"{run}/{name}")
        return read_unit(spark, f"{run}/{name}")

    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "round-0")
    changed, number = not labels.isEmpty(), 0
    while changed:
        number += 1
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        moved = labels.join(near, labels["node"] == near["a"]).select("node", F.least("component", "near").alias("component"), F.col("component").alias("old"))
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("root_label"))
        moved = moved.join(roots, moved["component"] == roots["root"]).select("node", F.least("component", "root_label").alias("component"), "old")
        moved = stored(moved, f"round-{number}")
        changed = not moved.where("component != old").isEmpty()
        labels = moved.drop("old")
    return labels
