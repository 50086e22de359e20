"""Shards of equal row count along a Hilbert curve through several metadata columns.

Rows that are close in all chosen columns get close curve positions, so a
shard spans a small range of every column and a reader that filters on any
of them skips most shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.common import read_table, stored

BITS = 4  # cells per dimension: 2 ** BITS
ROWS_PER_SPLIT = 1_000_000


def _text_key(value: Column, shared: Column) -> Column:
    """Six bytes after the prefix that all values share, as a number in byte order."""
    tail = F.substring(F.hex(F.encode(value, "UTF-8")), F.length(F.hex(F.encode(shared, "UTF-8"))) + F.lit(1), F.lit(12))
    return F.conv(F.rpad(tail, 12, "0"), 16, 10).cast("double")


def _shared_prefix(low: str | None, high: str | None) -> str:
    n = 0
    while low and high and n < min(len(low), len(high)) and low[n] == high[n]:
        n += 1
    return (low or "")[:n]


def _cells(df: DataFrame, dims: list[str]) -> list[Column]:
    """For each dimension, the quantile bin of a row (null goes to bin 0)."""
    kinds = dict(df.dtypes)
    texts = [d for d in dims if kinds[d] == "string"]
    shared = {}
    if texts:
        ends = df.agg(*[f(df[d]).alias(f"{i}{f.__name__}") for i, d in enumerate(texts) for f in (F.min, F.max)]).first()
        shared = {d: _shared_prefix(ends[2 * i], ends[2 * i + 1]) for i, d in enumerate(texts)}
    keys = [_text_key(df[d], F.lit(shared[d])) if d in shared else df[d].cast("double") for d in dims]
    cuts = [k / 2**BITS for k in range(1, 2**BITS)]
    edges = df.agg(*[F.percentile_approx(k, cuts, 1000).alias(str(i)) for i, k in enumerate(keys)]).first()
    out = []
    for i, key in enumerate(keys):
        steps = sorted(set(edges[i] or []))
        passed = [F.when(key >= F.lit(e), 1).otherwise(0) for e in steps]
        out.append(sum(passed, F.lit(0)).cast("int"))
    return out


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a cell given by one ``bits``-bit number per dimension.

    Two folds over (bit, dimension) steps: the first undoes the curve's
    reflections and swaps from the top bit down, the second Gray-codes
    the result; the bits are then interleaved.
    """
    n = len(cells)
    steps = F.array(*[F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i")) for b in range(bits - 1, 0, -1) for i in range(n)])

    def turn(x: Column, step: Column) -> Column:
        low = step["q"] - 1
        own = F.get(x, step["i"])
        swap = F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        is_set = own.bitwiseAND(step["q"]) != 0
        return F.transform(x, lambda v, j: F.when(is_set, F.when(j == 0, v.bitwiseXOR(low)).otherwise(v))
                           .when((j == 0) | (j == step["i"]), F.when(step["i"] == 0, v).otherwise(v.bitwiseXOR(swap)))
                           .otherwise(v))

    def gray(x: Column) -> Column:
        # Dimension i becomes the exclusive or of dimensions 0 to i.
        return F.transform(x, lambda _, i: F.aggregate(F.slice(x, 1, i + 1), F.lit(0), lambda a, v: a.bitwiseXOR(v)))

    def interleave(x: Column) -> Column:
        last = F.get(x, F.lit(n - 1))
        flip = F.aggregate(F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)]), F.lit(0),
                           lambda t, q: F.when(last.bitwiseAND(q) != 0, t.bitwiseXOR(q - 1)).otherwise(t))
        order = F.array(*[F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i")) for b in range(bits - 1, -1, -1) for i in range(n)])
        return F.transform(F.array(flip), lambda t: F.aggregate(
            order, F.lit(0), lambda a, s: a * 2 + F.when(F.get(x, s["i"]).bitwiseXOR(t).bitwiseAND(s["q"]) != 0, 1).otherwise(0)))[0]

    turned = F.aggregate(steps, F.array(*cells), turn)
    coded = F.transform(F.array(turned), gray)
    return F.transform(coded, interleave)[0]


def hilbert_shards(df: DataFrame, dims: list[str], n_shards: int, tie: list[str], rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Add ``curve``, ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 in its shard).

    Rows are ordered by curve position, then by the hash of the ``tie``
    columns, so equal values of them stay together.  Shards are runs of
    that order; their row counts differ by at most one.  A curve cell of
    any size is cut into splits of about ``rows_per_split`` rows by that
    hash, and only the row counts of cells and splits are summed up
    globally.  Nulls fall into the first bin of a dimension, repeated rows
    take separate slots, and an empty table stays empty.  Columns of the
    table named like the added ones are replaced.
    """
    df = df.drop("curve", "shard", "slot")
    placed = df.withColumns({"curve": hilbert_index(_cells(df, dims)), "__tie": F.xxhash64(*[df[c] for c in tie])})
    in_cell = placed.groupBy("curve").agg(F.count(F.lit(1)).alias("__n"))
    splits = in_cell.select("curve", F.ceil(F.col("__n") / rows_per_split).alias("__splits"))
    placed = placed.join(splits, "curve").withColumn("__split", F.floor(
        (F.shiftrightunsigned("__tie", 32).cast("double") / 2.0**32) * F.col("__splits")).cast("int")).drop("__splits")
    counts = placed.groupBy("curve", "__split").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("curve", "__split").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("curve", "__split").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = counts.select("curve", "__split", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"),
                           F.sum("__n").over(everything).alias("__total"))
    inside = Window.partitionBy("curve", "__split").orderBy(F.shiftrightunsigned("__tie", 32), "__tie", *tie)
    ranked = placed.join(starts, ["curve", "__split"]).withColumn("__rank", F.col("__start") + F.row_number().over(inside) - 1)
    # The first `extra` shards hold one row more than the others.
    base, extra = F.floor(F.col("__total") / n_shards), F.col("__total") % n_shards
    rank, wide = F.col("__rank"), F.floor(F.col("__total") / n_shards) + 1
    shard = F.when(rank < extra * wide, F.floor(rank / wide)).otherwise(extra + F.floor((rank - extra * wide) / F.greatest(base, F.lit(1))))
    first = F.col("shard") * base + F.least(F.col("shard").cast("long"), extra)
    return (ranked.withColumn("shard", shard.cast("int")).withColumn("slot", (rank - first).cast("long"))
            .drop("__tie", "__split", "__start", "__total", "__rank"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, rows in slot order, for readers that prune by file statistics."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """All documents in 24 shards of equal row count, ordered by language, source and size.

    ``size`` is the UTF-8 length of the text plus 8 bytes for the id, and
    ``text_crc32`` its checksum; a null text counts as empty.
    """
    raw = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(raw) + 8).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))
    # The passes over the metadata read this small table instead of the texts.
    docs = stored(docs, "shards")
    out = hilbert_shards(docs, ["lang", "source", "size"], n_shards, ["text_crc32", "doc_id"])
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"), "curve")
