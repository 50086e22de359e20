"""Join documents whose word-shingle sets have a high Jaccard similarity.

Equal sets are one class from the start.  Similar sets differ in few
shingles, so most parts of one, cut at fixed hashes, are parts of the other
too; only classes that share enough whole parts stay in play.

A pair of different sets can only be similar enough if it shares a shingle
in the first few shingles of both under *every* global order of the
shingles.  Three orders are used:

* rare-first order (exact counts among the classes in play) proposes pairs,
  together with a bound from the positions of the shared shingle,
* ascending and descending hash order must both agree before a pair's sets
  are intersected.

Each shingle first links its classes to one central class only.  After
that, only pairs from different components are still open, so a group of
near copies costs about one comparison per copy and prefix shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import let, lower_ascii, read_table, stored, words_of

PAIRS_AT_ONCE = 500
SPARE_PARTS = 0.1  # parts a set has beyond those that changes can spoil, as a share of these
BROADCAST_CLASSES = 1_000_000  # of 16 bytes each


def shingle_set(text: Column, width: int) -> Column:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words.

    Fewer words count as one run; a text without words has an empty set.
    """

    def runs(h: Column) -> Column:
        whole = F.transform(F.slice(h, 1, F.greatest(F.size(h) - (width - 1), F.lit(0))),
                            lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, width)]))
        return F.when(F.size(h) >= width, whole).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))

    return F.sort_array(F.array_distinct(let(F.transform(words_of(lower_ascii(text)), lambda w: F.xxhash64(w)), runs)))


def least_overlap(size: Column, percent: int) -> Column:
    """Shingles that a set of this size shares with any similar set."""
    return F.ceil(size * percent / 100).cast("int")


def most_changes(size: Column, percent: int) -> Column:
    """Shingles found in only one of two similar sets, at most; ``size`` is that of the smaller set."""
    return F.floor(size * (100 - percent) / percent)


def set_parts(s: Column, percent: int) -> Column:
    """A sorted set cut at fixed hashes: an array of ``parts`` (hashes of the non-empty ones) and ``needed``.

    A changed shingle spoils one part, so a similar set has at least
    ``needed`` of the parts too.  The cuts depend on the number of binary
    digits of the smaller set's size; there is one entry for each number
    that the smaller set of a pair can have.
    """

    def cut(digits: Column) -> Column:
        largest = F.pow(F.lit(2), digits) - 1
        place = let(F.ceil(most_changes(largest, percent) * F.lit(1 + SPARE_PARTS)) + 2, lambda count: F.transform(s, lambda x: F.shiftright(F.shiftright(x, 32) * count, 32)))
        starts = let(place, lambda p: F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: F.coalesce(F.get(p, i - 1) != F.get(p, i), F.lit(True))))
        parts = let(starts, lambda b: F.transform(b, lambda i, n: F.xxhash64(digits, F.slice(s, i + 1, F.coalesce(F.get(b, n + 1), F.size(s)) - i))))
        return let(parts, lambda h: F.struct(h.alias("parts"), (F.size(h) - most_changes(F.least(F.size(s), largest), percent)).alias("needed")))

    digits = lambda size: F.length(F.bin(size))
    return F.transform(F.sequence(digits(least_overlap(F.size(s), percent)), digits(F.size(s))), cut)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and its component's smallest node, for the undirected edges ``x`` - ``y``.

    Every round takes the smallest label among the neighbours and then the
    label of that label, so the number of rounds grows with the logarithm
    of the longest path.
    """
    both = stored(edges.select("x", "y").union(edges.select("y", "x")).distinct(), "components")
    labels = stored(both.groupBy(F.col("x").alias("node")).agg(F.least(F.min("y"), F.first("x")).alias("label")), "components")
    while True:
        near = both.join(labels, both["y"] == labels["node"]).groupBy("x").agg(F.min("label").alias("near"))
        closer = labels.join(near, labels["node"] == near["x"]).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = stored(closer.join(jump, "label").select("node", "old", F.least("label", "next").alias("label")), "components")
        labels = moved.drop("old")
        if moved.filter("old != label").isEmpty():
            return labels


def only(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """The sets of the listed classes; few enough ids are sent to the sets, so the others are not shuffled."""
    return sets.join(F.broadcast(ids) if ids.count() <= BROADCAST_CLASSES else ids, "cid", "left_semi")


def beside(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``x`` - ``y`` with the shingles of both, ``sx`` and ``sy``.

    A class ``y`` of very many pairs meets them in several parts.
    """
    needed = only(sets, pairs.select(F.explode(F.array("x", "y")).alias("cid")).distinct())
    loads = pairs.groupBy("y").agg(F.ceil(F.count(F.lit(1)) / PAIRS_AT_ONCE).alias("parts"))
    left = pairs.join(loads, "y").select("x", "y", F.pmod(F.xxhash64("x"), "parts").alias("part"))
    left = left.join(needed.select(F.col("cid").alias("x"), F.col("shingles").alias("sx")), "x")
    right = needed.select(F.col("cid").alias("y"), F.col("shingles").alias("sy")).join(loads, "y")
    return left.join(right.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))), ["y", "part"]).select("x", "y", "sx", "sy")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``x`` - ``y`` of class ids whose sets are similar.

    First only the top 16 bits of the shingles are compared, which keep
    their order: the first ones in ascending and in descending order must
    both have one in common, and enough must agree in all.  Whole sets only
    meet where that leaves the question open.
    """
    pairs = stored(pairs.select("x", "y").distinct(), "similarity")
    enough = lambda common: common * (100 + percent) >= percent * (F.size("sx") + F.size("sy"))
    length = lambda s: F.size(s) - least_overlap(F.size(s), percent) + 1
    low = F.arrays_overlap(F.slice("sx", 1, length("sx")), F.slice("sy", 1, length("sy")))
    high = F.arrays_overlap(F.slice("sx", -length("sx"), length("sx")), F.slice("sy", -length("sy"), length("sy")))
    # Shingles of one set that look alike are counted once by the intersection, so they are added.
    most = F.size(F.array_intersect("sx", "sy")) + F.size("sx") - F.size(F.array_distinct("sx"))
    brief = sets.select("cid", F.transform("shingles", lambda s: F.shiftright(s, 48).cast("smallint")).alias("shingles"))
    near = beside(pairs, brief).filter(F.when(low & high, enough(most)).otherwise(False)).select("x", "y")
    return beside(stored(near, "similarity"), sets).filter(enough(F.size(F.array_intersect("sx", "sy")))).select("x", "y")


def similarity_components(docs: DataFrame, key: str, text: str, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``key``, ``n_shingles`` and ``component_id``.

    Documents link when 100 * common >= percent * united shingles;
    ``component_id`` is the smallest key reachable by links, the own one
    included.  Null and wordless texts link with nothing.  Rows without a
    key get their class's component, or null, but link nothing.  Repeated
    rows are returned as often as they come.  Sets are held to be equal when
    their 64-bit hashes are.
    """
    given = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sized = given.select("id", shingle_set(F.col("text"), width).alias("s")).withColumn("size", F.size("s"))
    cuts = F.when(F.col("size") > 0, set_parts(F.col("s"), percent))
    rows = stored(sized.select("id", "size", F.when(F.col("size") > 0, F.xxhash64("s")).alias("cid"), cuts.alias("cuts")), "similarity")

    known = rows.filter(F.col("cid").isNotNull() & F.col("id").isNotNull())
    classes = known.groupBy("cid").agg(F.min("id").alias("first_id"), F.first("size").alias("size"), F.min(F.array_min("cuts.needed")).alias("needed"))
    parts = known.groupBy("cid").agg(F.first("cuts.parts").alias("parts")).select("cid", F.explode(F.flatten("parts")).alias("part")).repartition("part")
    # The smallest and largest class also tell whether there are two, and need no second shuffle of the parts.
    common = parts.groupBy("part").agg(F.min("cid").alias("a"), F.max("cid").alias("b")).filter("a != b").select("part")
    shared = parts.join(common, "part").groupBy("cid").count()
    in_play = classes.join(shared, "cid", "left").filter(F.coalesce("count", F.lit(0)) >= F.col("needed"))
    in_play = stored(in_play.select("cid", F.col("first_id").alias("id")), "similarity")
    # Few enough ids go to the texts; more of them meet the texts in a shuffle.
    chosen = F.broadcast(in_play) if in_play.count() <= BROADCAST_CLASSES else in_play
    sets = stored(given.join(chosen, "id").select("cid", shingle_set(F.col("text"), width).alias("shingles")), "similarity")
    sets = sets.filter(F.xxhash64("shingles") == F.col("cid"))  # before storing, this would become a join key and need the sets of all texts
    if not sets.groupBy("cid").count().filter("count > 1").isEmpty():  # only repeated rows come here twice
        sets = stored(sets.dropDuplicates(["cid"]), "similarity")

    # Rare-first prefixes; shingles of one class only come first and can match nothing.
    every = sets.select("cid", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = every.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    ordered = every.join(counts, "shingle").groupBy("cid", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    ordered = ordered.withColumn("own", F.col("size") - F.size("shared"))
    length = F.col("size") - least_overlap(F.col("size"), percent) + 1 - F.col("own")
    prefixes = ordered.filter(length > 0).select("cid", "size", "own", F.posexplode(F.slice("shared", 1, length)).alias("at", "entry"))
    prefixes = stored(prefixes.select("cid", "size", "own", (F.col("own") + F.col("at")).alias("at"), F.col("entry.shingle").alias("shingle")), "similarity")

    centres = prefixes.groupBy("shingle").agg(F.min(F.struct("own", "cid")).getField("cid").alias("y"))
    stars = prefixes.join(centres, "shingle").filter("cid != y").select(F.col("cid").alias("x"), "y")
    links = stored(similar(stars, sets, percent), "similarity")
    found = components(links)

    placed = prefixes.join(found.withColumnRenamed("node", "cid"), "cid", "left").withColumn("label", F.coalesce("label", "cid"))
    open_lists = placed.groupBy("shingle").agg(F.min("label").alias("a"), F.max("label").alias("b")).filter("a != b").select("shingle")
    placed = placed.join(open_lists, "shingle")
    other = placed.select("shingle", F.col("cid").alias("y"), F.col("size").alias("size_y"), F.col("at").alias("at_y"), F.col("label").alias("label_y"))
    # At the first shared shingle, all that both sets can still have in common lies behind it.
    reach = F.least(F.col("size") - F.col("at"), F.col("size_y") - F.col("at_y"))
    crossing = placed.join(other, (placed["shingle"] == other["shingle"]) & (F.col("cid") < F.col("y")) & (F.col("label") != F.col("label_y"))
                           & (reach * (100 + percent) >= percent * (F.col("size") + F.col("size_y")))).select(F.col("cid").alias("x"), "y")
    more = stored(similar(crossing, sets, percent), "similarity")
    if not more.isEmpty():
        found = components(links.union(more))

    lowest = classes.join(found.withColumnRenamed("node", "cid"), "cid").groupBy("label").agg(F.min("first_id").alias("lowest"))
    merged = found.withColumnRenamed("node", "cid").join(lowest, "label").select("cid", "lowest")
    named = classes.join(merged, "cid", "left").select("cid", F.coalesce("lowest", "first_id").alias("component_id"))
    return rows.join(named, "cid", "left").select(
        F.col("id").alias(key), F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose three-word shingle sets are at least 90 percent similar."""
    return similarity_components(read_table(spark, data_dir, "documents"), "doc_id", "text", width=3, percent=90)
