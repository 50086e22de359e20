"""Repair the turn structure of conversations with the fewest edits.

A repaired conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn.  The edits are found by Hirschberg's
divide and conquer: cost vectors over the four places in that pattern run
forward from the start and backward from the end, meet in the middle, and
the cheapest crossing splits the task in two.  Nothing but the vectors and
the edits is kept, so a conversation needs linear space.

Rows are kept in chunks of bounded size.  A conversation that spans several
chunks is first crossed from chunk to chunk, by the same method.
"""

from __future__ import annotations

from functools import cache, lru_cache
from math import inf

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.common import stored

CHUNK_BITS = 12  # a chunk holds at most 2**12 rows

# Places in the pattern, and where each role's initial leads from there.
START, SYSTEM, USER, ASSISTANT = PLACES = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
WANTED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}  # the role that an inserted or renamed turn takes
TURNS_TO_END = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
DELETE, INSERT, RENAME, TRUNCATED = 4, 3, 3, 3


class Move:
    """Cost from every place to every place, and the order of the edits that lead there.

    ``steps[p][t]`` is (cost, order): among the edits that start at one
    place, a smaller order stands for the text that sorts first.
    """

    def __init__(self, steps: list[dict[int, tuple[int, int]]]):
        self.steps = steps


@cache
def row_edits(initial: str, fault: str) -> list[dict[int, tuple[int, str]]]:
    """For each place before a row, the places after it with cost and text of the cheapest edits (first in order)."""
    found = []
    for origin in PLACES:
        best: dict[int, tuple[int, str]] = {}
        place = origin
        for inserted in range(3):  # a third turn would only lead back to an earlier place
            options = [("D", place, DELETE)]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault == "truncated" else 0
                options.append(("R", NEXT[place, WANTED[place]], RENAME + extra))
                if (place, initial) in NEXT:
                    options.append(("K", NEXT[place, initial], extra))
            for edit, target, cost in options:
                option = (cost + INSERT * inserted, "I" * inserted + edit)
                best[target] = min(best.get(target, option), option)
            place = NEXT[place, WANTED[place]]
        found.append(best)
    return found


@cache
def row_move(initial: str, fault: str) -> Move:
    edits = row_edits(initial, fault)
    texts = sorted({text for best in edits for _, text in best.values()})
    return Move([{t: (cost, texts.index(text)) for t, (cost, text) in best.items()} for best in edits])


Vector = tuple[tuple[float, int], ...]  # (cost, order) per place


def only(place: int) -> Vector:
    return tuple((0 if p == place else inf, p) for p in PLACES)


@lru_cache(100_000)
def ahead(vector: Vector, move: Move) -> tuple[Vector, float]:
    """The vector after a move, less its smallest cost, and that cost.

    All edit texts so far end with an edit of the same row, so none begins
    another: their order is settled by the order before the move and, from
    one place, by the order within it.
    """
    found: list[tuple] = [(inf, inf, 0)] * 4
    for (cost, order), steps in zip(vector, move.steps):
        if cost < inf:
            for target, (more, within) in steps.items():
                found[target] = min(found[target], (cost + more, order, within))
    least = min(f[0] for f in found)
    ranked = sorted(PLACES, key=lambda t: found[t][1:])
    return tuple((found[t][0] - least, ranked.index(t)) for t in PLACES), least


@lru_cache(100_000)
def behind(costs: tuple[float, ...], move: Move) -> tuple[float, ...]:
    """Costs from each place before a move to the end, less the smallest."""
    found = [min((cost + costs[t] for t, (cost, _) in steps.items()), default=inf) for steps in move.steps]
    least = min(found)
    return tuple(f - least for f in found)


def crossings(moves: list[Move], start: int, end: int) -> list[int]:
    """The place after each move on the cheapest way from start to end; of several, the one whose edits sort first."""
    if len(moves) == 1:
        return [end]
    half = len(moves) // 2
    vector, costs = only(start), tuple(0 if p == end else inf for p in PLACES)
    for move in moves[:half]:
        vector, _ = ahead(vector, move)
    for move in reversed(moves[half:]):
        costs = behind(costs, move)
    middle = min(PLACES, key=lambda p: (vector[p][0] + costs[p], vector[p][1]))
    return crossings(moves[:half], start, middle) + crossings(moves[half:], middle, end)


def best_end(moves: list[Move]) -> int:
    """The place after the last row from which the whole conversation ends cheapest."""
    vector = only(START)
    for move in moves:
        vector, _ = ahead(vector, move)
    return min(PLACES, key=lambda p: (vector[p][0] + INSERT * TURNS_TO_END[p], vector[p][1]))


def joined(moves: list[Move]) -> Move:
    """Many moves as one."""
    steps = []
    for start in PLACES:
        vector, total = only(start), 0.0
        for move in moves:
            vector, least = ahead(vector, move)
            total += least
        steps.append({p: (int(total + cost), order) for p, (cost, order) in enumerate(vector) if cost < inf})
    return Move(steps)


def edits_of(rows: list[tuple[str, str]], start: int, end: int, is_last: bool) -> list[tuple[str, str]]:
    """Edits and resulting turns of (initial, fault) rows between two places.

    A turn is ``k`` (the row with its own role), ``u`` or ``a`` (the row
    with that role), ``U`` or ``A`` (an inserted turn).
    """
    found, place = [], start
    for row, target in zip(rows, crossings([row_move(*row) for row in rows], start, end)):
        edits, turns, at = row_edits(*row)[place][target][1], "", place
        for edit in edits:
            if edit in "IR":
                turns += WANTED[at].upper() if edit == "I" else WANTED[at]
                at = NEXT[at, WANTED[at]]
        found.append((edits, turns + "k" * edits.endswith("K")))
        place = target
    if is_last and TURNS_TO_END[place]:
        missing = "UA"[-TURNS_TO_END[place]:]
        found[-1] = (found[-1][0] + "I" * len(missing), found[-1][1] + missing)
    return found


def segments(chunk: pd.DataFrame) -> list[pd.DataFrame]:
    """The chunk's rows in order, cut where another conversation begins."""
    chunk = chunk.sort_values("position")
    return [part for _, part in chunk.groupby(pd.factorize(chunk["conv_id"], use_na_sentinel=False)[0], sort=False)]


def moves_of(part: pd.DataFrame) -> list[Move]:
    return [row_move(*row) for row in zip(part["initial"], part["fault"])]


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The rows in conversation order, numbered by ``position`` and stored.

    Sorting by ranges spreads a long conversation over many tasks.
    """
    order = ["conv_id", "turn", "role", "text", "copy"]
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), blank("role"), blank("text"))
    rows = rows.withColumn("copy", F.monotonically_increasing_id())
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(rows.drop("copy").withColumn("position", F.monotonically_increasing_id()), "conversations")


def with_faults(rows: DataFrame) -> DataFrame:
    """conv_id (as text), position, the role's initial and the first fault of each ordered row."""
    content = F.md5(F.to_json(F.struct("role", "text")))
    # Found by aggregation and matched by position, so no frequent turn gathers in one task.
    first = rows.groupBy("conv_id", content).agg(F.min("position").alias("position")).select("position", F.lit(True).alias("is_first"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    flags = rows.select(F.col("conv_id").cast("string").alias("conv_id"), "position", F.substring("role", 1, 1).alias("initial"), last.alias("last"))
    fault = F.when(F.col("last") == "", "blank").when(F.col("is_first").isNull(), "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated").otherwise("")
    return flags.join(first, "position", "left").select("conv_id", "position", "initial", fault.alias("fault"))


def repair(turns: DataFrame) -> DataFrame:
    """Edit conversations (conv_id, turn, role, text) into the pattern at the least cost.

    Rows are taken by turn, nulls first, then role and text.  Returns each
    with its fault (``blank``, ``duplicate`` of an earlier turn,
    ``truncated``: no final mark, or empty), ``edits`` and ``turns``: the
    roles and texts that stand in its place.  Edits are Keep (free),
    Rename the role (3), Delete (4; a must for blanks and duplicates) and
    Insert an empty turn (3); a truncated turn that stays costs 3 more.  Of
    equally cheap ways the one whose initials sort first is taken.

    A null role or text counts as a single space.  Rows without conv_id
    form one conversation; equal rows are duplicates; other columns are
    left out; an empty table gives an empty result.
    """
    rows = ordered_turns(turns)
    flags = stored(with_faults(rows).withColumn("chunk", F.shiftright("position", CHUNK_BITS)), "conversations")

    def edges(chunk: pd.DataFrame) -> pd.DataFrame:
        """What the first and the last conversation of a chunk do to the costs; only they can go on outside."""
        parts = segments(chunk)
        ends = [parts[0], parts[-1]][:len(parts)]
        found = [[(p, t, *step) for p, steps in enumerate(joined(moves_of(part)).steps) for t, step in steps.items()] for part in ends]
        return pd.DataFrame({"conv_id": [part["conv_id"].iloc[0] for part in ends], "chunk": chunk["chunk"].iloc[0], "steps": found})

    def borders(conversation: pd.DataFrame) -> pd.DataFrame:
        """Where a conversation stands before and after each of its chunks."""
        conversation = conversation.sort_values("chunk")
        moves = []
        for listed in conversation["steps"]:
            steps: list[dict] = [{} for _ in PLACES]
            for s in listed:
                steps[s["p"]][s["t"]] = (s["cost"], s["rank"])
            moves.append(Move(steps))
        ends = crossings(moves, START, best_end(moves))
        last = [False] * (len(ends) - 1) + [True]
        return conversation[["conv_id", "chunk"]].assign(start=[START] + ends[:-1], end=ends, is_last=last)

    def solve(chunk: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        found, parts = [], segments(chunk)
        known = known.set_index("conv_id", drop=False)
        for i, part in enumerate(parts):
            listed = list(zip(part["initial"], part["fault"]))
            if i in (0, len(parts) - 1):
                name = part["conv_id"].iloc[0]
                border = known[known["conv_id"].isna()].iloc[0] if pd.isna(name) else known.loc[name]
                found += edits_of(listed, int(border["start"]), int(border["end"]), bool(border["is_last"]))
            else:
                found += edits_of(listed, START, best_end(moves_of(part)), True)
        rows = pd.concat(parts)
        return rows[["position", "fault"]].assign(edits=[f[0] for f in found], marks=[f[1] for f in found])

    edge = flags.groupBy("chunk").applyInPandas(edges, "conv_id string, chunk long, steps array<struct<p:int,t:int,cost:long,rank:int>>")
    border = edge.groupBy("conv_id").applyInPandas(borders, "conv_id string, chunk long, start int, end int, is_last boolean")
    solved = flags.groupBy("chunk").cogroup(border.groupBy("chunk")).applyInPandas(solve, "position long, fault string, edits string, marks string")
    role = lambda mark: F.when(F.lower(mark) == "u", "user").when(F.lower(mark) == "a", "assistant").otherwise(F.col("role"))
    text = lambda mark: F.when(mark.isin("U", "A"), "").otherwise(F.col("text"))
    marks = F.filter(F.split("marks", ""), lambda mark: mark != "")
    result = F.transform(marks, lambda mark: F.struct(role(mark).alias("role"), text(mark).alias("text")))
    return rows.join(solved, "position").select("conv_id", "position", "turn", "role", "text", "fault", "edits", result.alias("turns"))


def reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong, cost and initials of the edits, and the repaired turns.

    gaps: turn numbers missing between the least and the greatest; illegal:
    neighbours whose roles may not follow one another.
    """
    row = F.struct("position", "turn", "edits", "turns", F.substring("role", 1, 1).alias("initial"))
    rows = F.col("rows")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    stays = (F.col("fault") == "truncated") & ~F.col("edits").contains("D")
    cost = F.length(F.regexp_replace("edits", "[^IR]", "")) * INSERT + F.length(F.regexp_replace("edits", "[^D]", "")) * DELETE + F.when(stays, TRUNCATED).otherwise(0)
    found = repaired.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1).alias("span"), *map(count, ["blank", "duplicate", "truncated"]),
        F.sum(cost).alias("cost"), F.sort_array(F.collect_list(row)).alias("rows"))
    pairs: Column = F.arrays_zip(F.slice(rows["initial"], 1, F.size(rows) - 1).alias("a"), F.slice(rows["initial"], 2, F.size(rows)).alias("b"))
    legal = lambda pair: F.concat(pair["a"], pair["b"]).isin("su", "ua", "au")
    numbered = F.size(F.array_distinct(F.filter(rows["turn"], lambda t: t.isNotNull())))
    return found.select(
        "conv_id", F.coalesce(F.col("span") - numbered, F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda pair: ~legal(pair))).cast("long").alias("illegal"), "cost",
        F.array_join(rows["edits"], "").alias("audit"), F.flatten(rows["turns"]).alias("turns"))
