"""How sure are differences in conversion?  Tests per lead attribute, intervals between cycles."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from leadflow.operators.cleaning import CLEANED_LEADS_SQL, impute_ages
from leadflow.operators.funnel import LEAD, converted_leads, flag

ATTRIBUTES = ["age", "gender", "current_city", "current_education", "parent_occupation", "lead_gen_source"]


def chance_of_at_least(statistic: float, degrees: int) -> float:
    """Upper tail of the chi-square distribution, as the sum that it is for whole degrees of freedom."""
    half = statistic / 2
    if half <= 0:
        return 1.0
    first, start = (0.0, 0.0) if degrees % 2 == 0 else (math.erfc(math.sqrt(half)), 0.5)
    terms = (math.exp((start + i) * math.log(half) - half - math.lgamma(start + i + 1)) for i in range(degrees // 2))
    return min(1.0, first + math.fsum(terms))


@F.pandas_udf(DoubleType())
def p_value(statistic: pd.Series, degrees: pd.Series) -> pd.Series:
    return pd.Series([None if math.isnan(x) else chance_of_at_least(x, int(d)) for x, d in zip(statistic, degrees)], dtype="float64")


def conversion_tests(leads: DataFrame, interactions: DataFrame) -> DataFrame:
    """One row per attribute: units, values, chi-square statistic, its p-value and Cramer's V.

    A unit is a distinct pair of a lead and a non-null value.  The table of
    values by converted or not is counted in Spark, and only its sums, one
    row per attribute, reach Python.  The three figures are null when there
    are fewer than two values, or when all units or none are converted.
    """
    people = impute_ages(leads).join(converted_leads(interactions).withColumn("converted", F.lit(True)), LEAD, "left")
    people = people.where(F.col(LEAD).isNotNull()).select(LEAD, flag("converted").alias("converted"), *[F.col(a).cast("string").alias(a) for a in ATTRIBUTES])
    units = people.unpivot([LEAD, "converted"], ATTRIBUTES, "attribute", "value").where(F.col("value").isNotNull()).distinct()
    cells = units.groupBy("attribute", "value").agg(F.count("*").alias("n"), F.count_if("converted").alias("c"))
    sums = cells.groupBy("attribute").agg(F.sum("n").alias("n_units"), F.count("*").alias("n_values"), F.sum("c").alias("n_converted"))
    share = F.col("n_converted") / F.col("n_units")
    # Both cells of a value differ from what is expected by the same amount.
    part = F.pow(F.col("c") - F.col("n") * share, 2) / (F.col("n") * share * (1 - share))
    tested = (F.col("n_values") > 1) & F.col("n_converted").between(1, F.col("n_units") - 1)
    statistics = cells.join(F.broadcast(sums.where(tested)), "attribute").groupBy("attribute").agg(F.sum(part).alias("chi_square"))
    names = leads.sparkSession.createDataFrame([(a,) for a in ATTRIBUTES], "attribute string")
    found = names.join(F.broadcast(sums), "attribute", "left").join(F.broadcast(statistics), "attribute", "left").na.fill(0, ["n_units", "n_values"])
    return found.select(
        "attribute", "n_units", "n_values", "chi_square",
        p_value(F.coalesce("chi_square", F.lit(float("nan"))), F.col("n_values") - 1).alias("p_value"),
        F.sqrt(F.col("chi_square") / F.col("n_units")).alias("cramers_v"),
    )


DRAWS = 100_000


def cycle_intervals(assignments: DataFrame, interactions: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Difference in conversion rate between every two cycles, with the 95% interval of drawing the leads anew.

    Drawing n leads with replacement, of whom a share converted, gives a
    binomial number of conversions.  So the leads are counted once per
    cycle, and the draws are made from these counts; a fixed seed per cycle
    makes runs repeat.
    """
    members = assignments.where(F.col("cycle").isNotNull() & F.col(LEAD).isNotNull()).select("cycle", LEAD).distinct()
    members = members.join(converted_leads(interactions).withColumn("converted", F.lit(True)), LEAD, "left")
    counts = members.groupBy("cycle").agg(F.count("*").alias("n"), F.count_if(flag("converted")).alias("c"))

    def pairs(cycles: pd.DataFrame) -> pd.DataFrame:
        listed = [(int(r.cycle), int(r.n), int(r.c)) for r in cycles.sort_values("cycle").itertuples()]
        drawn = {cycle: np.random.default_rng(abs(cycle)).binomial(n, c / n, draws) / n for cycle, n, c in listed}
        found = []
        for (cycle, n, c), (other, m, d) in combinations(listed, 2):
            above, below = d * n - c * m, n * m
            hundredths = (abs(above) * 20_000 + below) // (2 * below) * (1 if above > 0 else -1)  # half away from zero
            low, high = np.quantile(drawn[other] - drawn[cycle], [0.025, 0.975], method="inverted_cdf")
            found.append((cycle, other, hundredths / 100, 100 * low, 100 * high))
        return pd.DataFrame(found, columns=["cycle", "other_cycle", "difference", "low", "high"])

    # One row per cycle, of which the result has every pair.
    return counts.groupBy().applyInPandas(pairs, "cycle int, other_cycle int, difference double, low double, high double")


# Reference SQL (DuckDB) over the raw tables; it has no chi-square distribution for the p-value.
CONVERSION_TESTS_SQL = "\nUNION ALL ".join(f"""
SELECT '{a}' AS attribute, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_units, count(*) AS n_values,
       CASE WHEN count(*) > 1 AND sum(c) BETWEEN 1 AND sum(n) - 1
            THEN sum(c * c / n) * sum(n) * sum(n) / (sum(c) * (sum(n) - sum(c))) - sum(c) * sum(n) / (sum(n) - sum(c)) END AS chi_square,
       sqrt(chi_square / n_units) AS cramers_v
FROM (SELECT {a}, CAST(count(*) AS DOUBLE) AS n, CAST(count(*) FILTER (WHERE lead_id IN (SELECT lead_id FROM interactions WHERE lead_stage = 'conversion')) AS DOUBLE) AS c
      FROM (SELECT DISTINCT lead_id, {a} FROM ({CLEANED_LEADS_SQL}) WHERE {a} IS NOT NULL AND lead_id IS NOT NULL) GROUP BY {a})""" for a in ATTRIBUTES)
