"""What changed between two loads of the tables: rows added, removed and loaded again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.operators.funnel import LEAD

PARTS = 4096


def part_of(lead: Column) -> Column:
    return F.pmod(F.xxhash64(lead), F.lit(PARTS)).cast("int")


def changed_parts(earlier: DataFrame, later: DataFrame) -> list[int]:
    """The parts of the leads whose rows are not the same, each as often, in both loads.

    Compared are the number of rows and the sums of two 64-bit hashes.
    The hashes skip nulls, so which columns are null is hashed as well.
    """
    def digests(df: DataFrame, sign: int) -> DataFrame:
        nulls = F.concat(*[F.isnull(c).cast("int").cast("string") for c in df.columns])
        hashes = df.select(part_of(F.col(LEAD)).alias("part"), F.lit(sign).alias("n"), *[F.xxhash64(F.lit(seed), nulls, *df.columns).alias(f"h{seed}") for seed in (1, 2)])
        halves = [half * sign for h in ("h1", "h2") for half in (F.shiftright(h, 32), F.col(h).bitwiseAND(0xFFFFFFFF))]  # small enough to add up
        return hashes.select("part", "n", *[half.alias(f"s{i}") for i, half in enumerate(halves)])

    sums = digests(earlier, -1).unionByName(digests(later, 1)).groupBy("part").agg(*[F.sum(c).alias(c) for c in ("n", "s0", "s1", "s2", "s3")])
    sums = sums.where("n != 0 OR s0 != 0 OR s1 != 0 OR s2 != 0 OR s3 != 0").select("part")
    return [r.part for r in sums.collect()]  # at most PARTS numbers


def table_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Per lead, the rows added, repeated and removed; rows are equal if all columns are, null equal to null.

    Leads are dealt into parts, and parts that did not change are skipped
    where the rows are read; loads without any change are not read again.
    Copies of a row are counted before the shuffle.
    """
    parts = changed_parts(earlier, later)
    both = earlier.withColumn("_later", F.lit(0)).unionByName(later.withColumn("_later", F.lit(1))).withColumn("_part", part_of(F.col(LEAD)))
    changed = both.where(f"_part IN ({', '.join(map(str, parts))})" if parts else "false")
    counts = changed.groupBy(*earlier.columns).agg(F.sum(1 - F.col("_later")).alias("_a"), F.sum("_later").alias("_b"))
    a, b = F.col("_a"), F.col("_b")
    total = lambda rows, when: F.sum(F.when(when, rows).otherwise(0))
    return counts.where(a != b).groupBy(LEAD).agg(
        total(b, a == 0).alias("n_added"), total(b - a, (a > 0) & (a < b)).alias("n_repeated"), total(a - b, a > b).alias("n_removed"))


def load_changes(earlier: dict[str, DataFrame], later: dict[str, DataFrame]) -> DataFrame:
    """The changes of every table, per lead whose rows differ between the loads."""
    found = [table_changes(earlier[name], later[name]).select(F.lit(name).alias("table_name"), "*") for name in earlier]
    return reduce(DataFrame.unionByName, found)
