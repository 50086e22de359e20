"""Models of conversion: stage-to-stage movement and a per-lead score.

``conversion_probability_by_stage`` treats each lead's sequence of calls
as a Markov chain over the four stages plus an ``exit`` state and asks how
likely a lead at each stage is to reach ``conversion``.  The transition
counts are aggregated in Spark; the resulting linear system is only as
large as the number of stages, and it is solved with column expressions
on a one-row table, so no data reaches the Spark driver.

``lead_conversion_score`` fits a logistic regression (Spark ML) on what
is known about a lead before the consideration stage and scores every
lead, to rank follow-ups.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.stages import REASON_DEMO_SCHEDULE, STAGES, is_successful
from leadflow.operators.calls import with_next_call
from leadflow.operators.cleaning import impute_ages
from leadflow.operators.funnel import education_group

TRANSIENT = [s for s in STAGES if s != "conversion"]
TARGETS = TRANSIENT + ["conversion", "exit"]


def stage_transition_counts(interactions: DataFrame) -> DataFrame:
    """Transitions (from stage, to stage) of the absorbing chain, with counts.

    Calls are distinct call ids at one of the four stages, ordered per lead
    by log time then call id.  Calls after a lead's first conversion-stage
    call are ignored; a lead's last call moves to ``exit`` unless it is at
    ``conversion``.
    """
    calls = interactions.where(F.col("lead_stage").isin(STAGES)).select(
        "lead_id", "logged_at", "call_id", "lead_stage"
    )
    # A lead's first conversion-stage call rides along the ordering's
    # chunk-level step instead of a separate join on the call rows.
    first_conversion = F.when(F.col("lead_stage") == "conversion", F.struct("logged_at", "call_id"))
    ordered = with_next_call(calls, ["lead_stage"], drop_copies=True, key_mins={"_fc": first_conversion})
    kept = ordered.where(
        F.col("_fc").isNull() | (F.struct("logged_at", "call_id") < F.col("_fc"))
    )
    return kept.groupBy(
        F.col("lead_stage").alias("from_stage"),
        F.coalesce(F.col("next.lead_stage"), F.lit("exit")).alias("to_stage"),
    ).agg(F.count("*").alias("n"))


def _det3(m: list[list[Column]]) -> Column:
    return (
        m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1])
        - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
        + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0])
    )


def conversion_probability_by_stage(interactions: DataFrame) -> DataFrame:
    """Probability of eventually converting from each non-conversion stage.

    Solves p = P(s, conversion) + sum_t P(s, t) p(t) over the transient
    stages by Cramer's rule on (I - Q) p = r.  A stage without outgoing
    transitions is left out of the system (its row becomes p = 0) and of
    the output.
    """
    counts = stage_transition_counts(interactions)
    cells = {
        (s, t): F.sum(F.when((F.col("from_stage") == s) & (F.col("to_stage") == t), F.col("n")).otherwise(0))
        for s in TRANSIENT
        for t in TARGETS
    }
    wide = counts.agg(*[c.cast("double").alias(f"n_{s}_{t}") for (s, t), c in cells.items()])
    out = {s: sum((F.col(f"n_{s}_{t}") for t in TARGETS), F.lit(0.0)) for s in TRANSIENT}

    def prob(s: str, t: str) -> Column:
        return F.when(out[s] > 0, F.col(f"n_{s}_{t}") / out[s]).otherwise(F.lit(0.0))

    a = [
        [
            (F.lit(1.0) if i == j else F.lit(0.0)) - prob(s, t)
            for j, t in enumerate(TRANSIENT)
        ]
        for i, s in enumerate(TRANSIENT)
    ]
    r = [prob(s, "conversion") for s in TRANSIENT]
    det = _det3(a)
    solved = []
    for k, s in enumerate(TRANSIENT):
        replaced = [[r[i] if j == k else a[i][j] for j in range(3)] for i in range(3)]
        solved.append(
            F.struct(
                F.lit(s).alias("lead_stage"),
                (_det3(replaced) / det).alias("p_convert"),
                out[s].alias("_out"),
            )
        )
    return (
        wide.select(F.explode(F.array(*solved)).alias("row"))
        .select("row.*")
        .where(F.col("_out") > 0)
        .drop("_out")
    )


def lead_features(leads: DataFrame, assignments: DataFrame, demos: DataFrame, interactions: DataFrame) -> DataFrame:
    """One row per lead of the lead table with pre-consideration features and the label.

    Attributes of a lead listed more than once are resolved deterministically
    (smallest value); ages are imputed first.  Early calls are those at stage
    ``lead``.  The label is a call at stage ``conversion``.
    """
    base = impute_ages(leads).where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        F.max("age").alias("age"),
        F.min(F.upper(F.trim("gender"))).alias("gender"),
        F.min(education_group(F.col("current_education"))).alias("education_group"),
        F.min("lead_gen_source").alias("lead_gen_source"),
    )
    assigned = assignments.groupBy("lead_id").agg(
        F.min("cycle").alias("cycle"), F.min("jnr_sm_id").alias("jnr_sm_id")
    )
    watched = demos.groupBy("lead_id").agg(
        F.lit(1.0).alias("has_demo"),
        F.max(F.least(F.col("watched_percentage"), F.lit(100))).alias("max_watched"),
    )
    early = F.col("lead_stage") == "lead"
    calls = interactions.groupBy("lead_id").agg(
        F.count_if(early).alias("early_calls"),
        F.count_if(early & is_successful(F.col("call_status"))).alias("early_successful"),
        F.bool_or(
            F.coalesce(
                early & is_successful(F.col("call_status")) & (F.col("call_reason") == REASON_DEMO_SCHEDULE),
                F.lit(False),
            )
        ).alias("demo_booked"),
        F.bool_or(F.coalesce(F.col("lead_stage") == "conversion", F.lit(False))).alias("converted"),
    )
    return (
        base.join(assigned, "lead_id", "left")
        .join(watched, "lead_id", "left")
        .join(calls, "lead_id", "left")
        .select(
            "lead_id",
            F.coalesce("age", F.lit(-1)).cast("double").alias("age"),
            F.coalesce("gender", F.lit("unknown")).alias("gender"),
            "education_group",
            F.coalesce("lead_gen_source", F.lit("unknown")).alias("lead_gen_source"),
            F.coalesce(F.col("cycle").cast("string"), F.lit("unknown")).alias("cycle"),
            F.coalesce("jnr_sm_id", F.lit("unknown")).alias("jnr_sm_id"),
            F.coalesce("has_demo", F.lit(0.0)).alias("has_demo"),
            F.coalesce("max_watched", F.lit(0)).cast("double").alias("max_watched"),
            F.coalesce("early_calls", F.lit(0)).cast("double").alias("early_calls"),
            F.coalesce("early_successful", F.lit(0)).cast("double").alias("early_successful"),
            F.coalesce("demo_booked", F.lit(False)).cast("double").alias("demo_booked"),
            F.coalesce("converted", F.lit(False)).cast("double").alias("label"),
        )
    )


CATEGORICAL = ["gender", "education_group", "lead_gen_source", "cycle", "jnr_sm_id"]
NUMERIC = ["age", "has_demo", "max_watched", "early_calls", "early_successful", "demo_booked"]


def holdout_flag(lead_id: Column, holdout_share: float) -> Column:
    """Deterministic split: a lead is held out when its id hashes below the share."""
    return (F.abs(F.xxhash64(lead_id)) % 10_000) < int(holdout_share * 10_000)


def score_leads(features: DataFrame, holdout_share: float = 0.2) -> DataFrame:
    """Conversion probability for every lead of a :func:`lead_features` table.

    The model is fitted on the leads outside a hashed hold-out share and
    applied to all leads; ``split`` tells which side each lead was on, so
    the hold-out rows measure the model honestly.  Fitting reads the
    features once per indexer and per optimiser pass, so ``features``
    should be a stored table rather than a long lineage over the call log.
    """
    features = features.withColumn(
        "split", F.when(holdout_flag(F.col("lead_id"), holdout_share), "holdout").otherwise("train")
    )
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    fitted = Pipeline(stages=[*indexers, encoder, assembler, model]).fit(features.where(F.col("split") == "train"))
    scored = fitted.transform(features)
    return scored.select(
        "lead_id",
        vector_to_array("probability")[1].alias("conversion_score"),
        (F.col("label") > 0).alias("converted"),
        "split",
    )


def lead_conversion_score(
    leads: DataFrame,
    assignments: DataFrame,
    demos: DataFrame,
    interactions: DataFrame,
    holdout_share: float = 0.2,
) -> DataFrame:
    """Conversion probability for every lead from a logistic regression (see :func:`score_leads`)."""
    return score_leads(lead_features(leads, assignments, demos, interactions), holdout_share)
