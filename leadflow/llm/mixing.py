"""Mix documents to target weights over a tree of domain, language and source.

Token budgets flow down the tree by weight.  A node that holds fewer
tokens than its budget hands the rest to its siblings; only when a whole
branch is short does the rest go to the branch's own siblings.  Each leaf
then reads its documents in seeded random order, epoch after epoch, as near
to its budget as whole documents allow; what long documents leave unfilled
goes to its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.common import read_table, stored, words_of

LEVELS = ["domain", "lang", "source"]
# Share of a node among its siblings; a value that is not listed weighs 1.
WEIGHTS = {"domain": {"note": 1.0, "article": 3.0, "long": 2.0}, "lang": {"en": 3.0}, "source": {}}
MAX_EPOCHS = 4
BUCKETS = 1024


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    out = F.lit(1.0)
    for value, weight in weights.get(level, {}).items():
        out = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(out)
    return out


def share_budget(nodes: DataFrame, parent: list[str], name: str) -> DataFrame:
    """Split each parent's ``budget`` over its children by ``weight``, none above its ``room``.

    Children are taken in the order of room per weight.  Those whose room
    is below their fair part of what is still to give are filled; all
    later ones share the rest at one common level.
    """
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = siblings.orderBy(F.col("room") / F.col("weight"), name)
    nodes = nodes.filter("weight > 0").withColumns({
        "__given": F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "__to_weigh": F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
    })
    nodes = nodes.withColumn("__level", (F.col("budget") - F.col("__given")) / F.col("__to_weigh"))
    full = F.col("room") <= F.col("__level") * F.col("weight")
    nodes = nodes.withColumn("__common", F.max(F.when(~full, F.col("__level"))).over(siblings))
    share = F.when(full, F.col("room")).otherwise(F.greatest(F.col("__common"), F.lit(0.0)) * F.col("weight"))
    return nodes.withColumn("budget", share).drop("__given", "__to_weigh", "__level", "__common")


def leaf_budgets(supply: DataFrame, budget: float | None, weights: dict[str, dict[str, float]], max_epochs: int) -> DataFrame:
    """Token budget of every (domain, lang, source) leaf of ``supply`` (columns LEVELS and ``tokens``).

    ``budget`` defaults to the tokens that there are.
    """
    room = supply.withColumn("room", F.col("tokens").cast("double") * max_epochs)
    tree = None
    for depth, level in enumerate(LEVELS):
        path = LEVELS[: depth + 1]
        nodes = room.groupBy(*path).agg(F.sum("room").alias("room"), F.sum("tokens").alias("tokens"))
        if tree is None:
            everything = Window.partitionBy(F.lit(0))
            total = F.sum("tokens").over(everything).cast("double") if budget is None else F.lit(float(budget))
            nodes = nodes.withColumn("budget", total)
        else:
            nodes = nodes.join(tree, LEVELS[:depth])
        nodes = share_budget(nodes.withColumn("weight", _weight(level, weights)), LEVELS[:depth], level)
        tree = nodes.select(*path, "budget", *(["tokens"] if depth == len(LEVELS) - 1 else []))
    return tree


def _reads(placed: DataFrame, leaves: DataFrame) -> DataFrame:
    """What each leaf reads for its ``budget``: all documents ``__full`` times, then once more those up to ``__rest``
    tokens of its order and the one that ends at ``__pick``; ``__read`` is the sum.

    ``__pick`` is the unread document that closes the gap to the budget best, or null if none
    lands nearer to it than the gap does.  There are few leaves, so they are broadcast: a large one stays spread out.
    """
    full = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1).cast("int")
    leaves = leaves.withColumn("__full", full).withColumn("__rest", F.floor(F.col("budget") - F.col("__full") * F.col("tokens") + 1e-6))
    ends = placed.select(*LEVELS, "__size", "__end")
    within = ends.join(F.broadcast(leaves.select(*LEVELS, "__rest")), LEVELS).filter("__end <= __rest").groupBy(*LEVELS).agg(F.max("__end").alias("__within"))
    leaves = leaves.join(within, LEVELS, "left").withColumn("__within", F.coalesce("__within", F.lit(0)))
    gap = F.col("__rest") - F.col("__within")
    miss = F.abs(F.col("__size") - gap)
    unread = ends.join(F.broadcast(leaves.select(*LEVELS, "__rest", "__within")), LEVELS).filter((F.col("__end") > F.col("__rest")) & (miss < gap))
    best = unread.groupBy(*LEVELS).agg(F.min(F.struct(miss.alias("miss"), "__end", "__size")).alias("__best"))
    leaves = leaves.join(best, LEVELS, "left").withColumn("__pick", F.col("__best.__end"))
    read = F.col("__full") * F.col("tokens") + F.col("__within") + F.coalesce("__best.__size", F.lit(0))
    return leaves.withColumn("__read", read).drop("__within", "__best")


def _hand_on(leaves: DataFrame, parent: list[str], max_epochs: int) -> DataFrame:
    """Share what the leaves below each ``parent`` left unfilled of their ``__plan`` among those that met their budget."""
    below = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    leaves = leaves.withColumn("__spare", F.sum(F.floor(F.col("__plan") + 1e-6) - F.col("__read")).over(below))
    room = F.col("tokens").cast("double") * max_epochs - F.col("budget")
    takers = leaves.filter((F.abs(F.col("budget") - F.col("__read")) < 1) & (room > 0) & (F.col("__spare") >= 1))
    takers = takers.select(*LEVELS, F.col("__spare").alias("budget"), room.alias("room"), F.col("__plan").alias("weight"), F.concat_ws("/", *LEVELS).alias("__name"))
    more = share_budget(takers, parent, "__name").select(*LEVELS, F.col("budget").alias("__more"))
    budget = F.col("budget") + F.coalesce("__more", F.lit(0.0))
    return leaves.join(more, LEVELS, "left").select(*LEVELS, "tokens", "__plan", budget.alias("budget"))


def mix(docs: DataFrame, tokens: str, key: str, budget: float | None = None, weights: dict[str, dict[str, float]] | None = None,
        max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """The mixed training set: one row per document and ``epoch`` in which it is read.

    ``docs`` has the columns LEVELS (null is replaced by ''), the token
    count ``tokens`` and the id ``key``.  A leaf reads all of its documents
    in each full epoch, and in the last one those that come first in an
    order drawn from the seed, as long as they fit into the rest of its
    budget.  One more document is read if that lands nearer to the budget.
    What is still unfilled goes to the leaf's siblings, then to those of
    its branch.  Every leaf is cut into buckets of that order, so a leaf of any
    size is summed and ranked in parallel.  An empty table gives an empty
    result; repeated rows count as documents of their own.
    """
    docs = docs.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in LEVELS} | {tokens: F.coalesce(F.col(tokens), F.lit(0)).cast("long")})
    draw = F.xxhash64(F.lit(seed), F.col(key))
    docs = docs.withColumn("__draw", draw).withColumn("__bucket", F.shiftrightunsigned("__draw", 54).cast("int"))
    sums = docs.groupBy(*LEVELS, "__bucket").agg(F.sum(tokens).alias("__sum"))
    before = Window.partitionBy(*LEVELS).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("__start", F.coalesce(F.sum("__sum").over(before), F.lit(0))).drop("__sum")
    inside = Window.partitionBy(*LEVELS, "__bucket").orderBy("__draw", key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = docs.join(starts, [*LEVELS, "__bucket"]).withColumn("__end", F.col("__start") + F.sum(tokens).over(inside))
    placed = stored(placed.withColumn("__size", F.col(tokens)).drop("__draw", "__bucket", "__start"), "mix")

    supply = placed.groupBy(*LEVELS).agg(F.sum("__size").alias("tokens"))
    leaves = leaf_budgets(supply, budget, weights or WEIGHTS, max_epochs).withColumn("__plan", F.col("budget"))
    leaves = stored(_reads(placed, stored(leaves, "mix")), "mix")
    for depth in reversed(range(len(LEVELS))):
        leaves = stored(_reads(placed, stored(_hand_on(leaves, LEVELS[:depth], max_epochs), "mix")), "mix")

    once_more = (F.col("__end") <= F.col("__rest")) | ((F.col("__end") == F.col("__pick")) & (F.col("__size") > 0))
    reads = F.col("__full") + F.when(once_more, 1).otherwise(0)
    read = placed.join(F.broadcast(leaves.select(*LEVELS, "__full", "__rest", "__pick")), LEVELS).withColumn("__reads", reads).filter("__reads > 0")
    return read.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("__reads")))).drop("__full", "__rest", "__pick", "__end", "__size", "__reads")


def document_domain(n_chars: Column) -> Column:
    """Domain of a document by its length, for tables without a domain column."""
    return F.when(n_chars < 1_000, "note").when(n_chars < 10_000, "article").otherwise("long")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents mixed to the default weights, with as many tokens (words) as there are.

    One row per document and epoch: ids, leaf and token count; texts are
    looked up by ``doc_id`` when the training set is written.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", document_domain(F.length(text)).alias("domain"), "lang", "source", F.size(words_of(text)).alias("n_tokens"))
    return mix(stored(docs, "mix"), "n_tokens", "doc_id")
