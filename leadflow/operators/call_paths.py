"""Common call paths: step sequences that many converted or many lost leads went through.

A path is grown step by step.  Each lead's calls after a path's earliest
match are all that matters for longer paths, so leads that have the same
calls left are counted as one row, and only paths that are common
themselves are grown further.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.config import new_run_dir

CONVERSION = "conversion"
ONE_IN = 10  # a path is common if more than one in ten leads of either outcome took it
HOUR = 3600 * 1_000_000  # in microseconds
STEP = "struct<lead_stage:string,call_reason:string>"


def _stored(df: DataFrame) -> DataFrame:
    path = new_run_dir(df.sparkSession, "call-paths")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def condensed(word: Column, n_letters: int, longest: int) -> Column:
    """A shorter sequence that holds the same subsequences of up to ``longest`` letters.

    ``due`` tells per letter how long a subsequence must at least be for its
    earliest match to end at that letter's next place.  Places beyond
    ``longest`` are left out.
    """
    start = F.struct(F.array_repeat(F.lit(1), n_letters).alias("due"), F.array().cast("array<int>").alias("kept"))

    def read(state: Column, letter: Column) -> Column:
        depth = F.element_at(state["due"], letter)
        due = F.transform(state["due"], lambda d, i: F.when(i == letter - 1, depth + 1).otherwise(F.least(d, depth + 1)))
        kept = F.when(depth <= longest, F.concat(state["kept"], F.array(letter))).otherwise(state["kept"])
        return F.struct(due.alias("due"), kept.alias("kept"))

    return F.when(F.size(word) > longest, F.aggregate(word, start, read, lambda state: state["kept"])).otherwise(word)


def _sequences(calls: DataFrame, letters: DataFrame, n_letters: int, longest: int) -> DataFrame:
    """Each different sequence of letters (``rest``), and how many converted and lost leads have it.

    Calls are put in order within each hour and shortened there, so a lead
    with very many calls brings at most a short sequence per hour to one task.
    """
    same = calls["lead_stage"].eqNullSafe(letters["lead_stage"]) & calls["call_reason"].eqNullSafe(letters["call_reason"])
    letter = F.when(calls["lead_stage"] == CONVERSION, F.lit(0)).otherwise(F.col("letter")).alias("letter")
    marked = calls.join(letters, same, "left").select("lead_id", "logged_at", "call_id", letter).filter("letter is not null")
    hours = marked.groupBy("lead_id", F.floor(F.unix_micros("logged_at") / HOUR).alias("hour")).agg(
        F.sort_array(F.collect_set(F.struct("logged_at", "call_id", "letter")))["letter"].alias("word"))
    end = F.array_position("word", 0).cast("int")
    hours = hours.withColumn("converted", end > 0).withColumn("word", F.when(end > 0, F.slice("word", 1, end - 1)).otherwise(F.col("word")))
    hours = hours.select("lead_id", F.struct("hour", "converted", condensed(F.col("word"), n_letters, longest).alias("word")).alias("part"))
    leads = hours.groupBy("lead_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    last = F.array_position("parts.converted", True).cast("int")
    leads = leads.select((last > 0).alias("converted"), F.flatten(F.when(last > 0, F.slice("parts", 1, last)).otherwise(F.col("parts"))["word"]).alias("word"))
    return leads.groupBy(condensed(F.col("word"), n_letters, longest).alias("rest")).agg(
        F.count_if("converted").alias("converted_leads"), F.count_if(~F.col("converted")).alias("lost_leads"))


def common_call_paths(interactions: DataFrame) -> DataFrame:
    """Paths of two or more steps taken by over a tenth of all converted or of all lost leads.

    A step is a call's stage and reason, null being a value.  A lead took a
    path if its calls have these steps in this order, with or without others
    in between.  Of a converted lead, only calls before its first one at the
    conversion stage count.  Copies of a call count once.  Without calls
    there are no paths.
    """
    calls = interactions.select("lead_id", "lead_stage", "call_reason", "logged_at", "call_id")
    leads = _stored(calls.groupBy("lead_id").agg(
        F.count("*").alias("n_calls"), F.coalesce(F.bool_or(F.col("lead_stage") == CONVERSION), F.lit(False)).alias("converted"),
        F.collect_set(F.struct("lead_stage", "call_reason")).alias("steps")))
    sums = [F.count_if("converted").alias("converted_leads"), F.count_if(~F.col("converted")).alias("lost_leads")]
    total = leads.agg(*sums).first()
    common = (F.col("converted_leads") * ONE_IN > total.converted_leads) | (F.col("lost_leads") * ONE_IN > total.lost_leads)

    # No common path is longer than the calls of the leads that took it.
    longer = Window.partitionBy("converted").orderBy(F.desc("n_calls"))
    lengths = leads.groupBy("converted", "n_calls").agg(*sums).withColumns({c: F.sum(c).over(longer) for c in ("converted_leads", "lost_leads")})
    longest = lengths.filter(common).agg(F.max("n_calls")).first()[0] or 0

    # A common step is one of at least a tenth of all leads of an outcome, so there are few.
    steps = leads.select("converted", F.explode("steps").alias("step")).groupBy("step").agg(*sums).filter(common).select("step.*")
    steps = steps.filter(~F.col("lead_stage").eqNullSafe(CONVERSION))
    letters = _stored(steps.withColumn("letter", F.row_number().over(Window.orderBy("lead_stage", "call_reason"))))
    names = [F.struct(F.lit(r.lead_stage).alias("lead_stage"), F.lit(r.call_reason).alias("call_reason")).cast(STEP) for r in letters.orderBy("letter").collect()]

    grown = _sequences(calls, letters, len(names), longest).withColumn("path", F.array().cast("array<int>"))
    counts = [F.sum(c).alias(c) for c in ("converted_leads", "lost_leads")]
    levels = []
    while True:
        following = grown.withColumn("letter", F.explode(F.array_distinct("rest")))
        left = F.slice("rest", F.array_position("rest", F.col("letter")).cast("int") + 1, F.size("rest"))
        grown = _stored(following.groupBy(F.concat("path", F.array("letter")).alias("path"), left.alias("rest")).agg(*counts))
        levels.append(_stored(grown.groupBy("path").agg(*counts).filter(common)))
        if levels[-1].isEmpty():
            break
        grown = grown.filter(F.size("rest") > 0).join(levels[-1].select("path"), "path")
    found = reduce(DataFrame.union, levels).filter(F.size("path") > 1)
    return found.withColumn("path", F.transform("path", lambda letter: F.element_at(F.array(*names).cast(f"array<{STEP}>"), letter)))
