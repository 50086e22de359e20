"""Drop-out reasons that are spellings of one another, found without a list of known ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from leadflow.functions.components import components
from leadflow.functions.spelling import folded
from leadflow.schemas import REASON_COLUMNS

MOST_EDITS = 2
LENGTH_PER_EDIT = 5  # one edit is allowed for every five characters of the longer text


def edits_allowed(length: int) -> int:
    return min(MOST_EDITS, length // LENGTH_PER_EDIT)


def parts(length: int, number: int) -> list[tuple[int, int]]:
    return [(length * i // number, length * (i + 1) // number) for i in range(number)]


def own_blocks(text: str) -> list[str]:
    """The text in as many parts, and one more, as an equally long or longer text may have edits."""
    numbers = {edits_allowed(len(text) + more) + 1 for more in range(MOST_EDITS + 1)} - {1}
    return [f"{n}:{i}:{len(text)}:{text[a:b]}" for n in sorted(numbers) for i, (a, b) in enumerate(parts(len(text), n))]


def sought_blocks(text: str) -> list[str]:
    """The blocks of which an alike text, not longer than this one, must have at least one.

    Each edit spoils one part at most, so one part stays as it is; it may
    stand as many places further left or right as there are edits.
    """
    edits, found = edits_allowed(len(text)), set()
    for length in range(len(text) - edits, len(text) + 1) if edits else ():
        for i, (a, b) in enumerate(parts(length, edits + 1)):
            starts = range(max(0, a - edits), min(len(text) - (b - a), a + edits) + 1)
            found |= {f"{edits + 1}:{i}:{length}:{text[start:start + b - a]}" for start in starts}
    return sorted(found)


def alike_pairs(texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct ``text`` values within the allowed edits, compared only if they share a block."""
    blocks = lambda function: F.explode(F.pandas_udf(lambda values: values.map(function), ArrayType(StringType()))("text")).alias("block")
    longer = texts.select(F.col("text").alias("a"), blocks(sought_blocks))
    shorter = texts.select(F.col("text").alias("b"), blocks(own_blocks))
    pairs = longer.join(shorter, "block").where("a != b").select("a", "b").distinct()
    allowed = F.least(F.lit(MOST_EDITS), F.floor(F.length("a") / LENGTH_PER_EDIT))
    return pairs.where(F.levenshtein("a", "b", MOST_EDITS).between(0, allowed))


def reason_spelling_groups(reasons: DataFrame) -> DataFrame:
    """Every distinct reason with its number of rows and the commonest reason of its group.

    Reasons that are equal after Unicode composition, trimming and ignoring
    case are one text; texts linked by a chain of alike ones are one group.
    Only distinct values are compared.
    """
    given = reasons.select(F.explode(F.array(*REASON_COLUMNS)).alias("reason")).where(F.col("reason").isNotNull())
    counts = given.groupBy("reason").agg(F.count("*").alias("n_rows")).withColumn("text", folded(F.col("reason")))
    groups = components(alike_pairs(counts.select("text").distinct()))
    named = counts.join(groups, counts["text"] == groups["node"], "left").withColumn("group", F.coalesce("component", "text"))
    commonest = named.groupBy("group").agg(F.min_by("reason", F.struct(-F.col("n_rows"), F.col("reason"))).alias("group_reason"))
    return named.join(commonest, "group").select("reason", "n_rows", "group_reason")
