"""Dealing rows over tasks by key."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_BITS = 13  # neighbouring rows, 8192 at a time, stay together
PARTS = 16  # parts of the rows per shuffle partition, so that partitions get about equally many

def spread(df: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt by key over all of the session's shuffle partitions.

    Adaptive execution merges shuffle partitions up to a compressed size,
    but sorting or grouping millions of short rows takes many times that in
    memory.  It leaves partitions dealt here as they are, and with them
    those of whatever is joined to these rows by the same keys.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def in_parts(df: DataFrame) -> DataFrame:
    """The rows with a number ``_part``, each part whole in one shuffle partition.

    A part has few rows whatever the size of the files read.  Rows are dealt
    in short runs by their place, not their values, so neighbours with equal
    values still collapse and a very frequent row doesn't fill one part.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * PARTS
    part = F.pmod(F.xxhash64(F.shiftright(F.monotonically_increasing_id(), RUN_BITS)), F.lit(n))
    return spread(df.withColumn("_part", part), "_part")


def count_copies(frames: list[DataFrame]) -> DataFrame:
    """The distinct rows of all frames, each dealt by :func:`in_parts`, and their number of copies ``_n``.

    Copies are counted within each part first, so what is dealt by value is
    at most one row per part and value.
    """
    keys = [c for c in frames[0].columns if c != "_part"]
    counted = [df.groupBy("_part", *keys).agg(F.count("*").alias("_n")).drop("_part") for df in frames]
    return spread(reduce(DataFrame.unionByName, counted), *keys).groupBy(*keys).agg(F.sum("_n").alias("_n"))
