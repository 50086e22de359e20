"""Names used by the call log and the funnel definitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Call stages in funnel order.
STAGES = ["lead", "awareness", "consideration", "conversion"]

SUCCESSFUL = "successful"

# Call reasons that the funnel definitions test.
REASON_INTRODUCTION = "lead_introduction"
REASON_DEMO_SCHEDULE = "demo_schedule"
REASON_POST_DEMO = "post_demo_followup"
REASON_TO_CONSIDER = "followup_for_consideration"
REASON_INTERESTED = "interested_for_conversion"
REASON_TO_CONVERT = "followup_for_conversion"
REASON_CONVERTED = "successful_conversion"


def stage_rank(stage: Column) -> Column:
    """1 to 4 for the funnel stages in order; null for anything else."""
    expr = F.lit(None).cast("int")
    for rank, name in reversed(list(enumerate(STAGES, start=1))):
        expr = F.when(stage == name, F.lit(rank)).otherwise(expr)
    return expr


def stage_name(rank: Column) -> Column:
    """Inverse of :func:`stage_rank`; null for a null rank."""
    expr = F.lit(None).cast("string")
    for r, name in reversed(list(enumerate(STAGES, start=1))):
        expr = F.when(rank == r, F.lit(name)).otherwise(expr)
    return expr


def is_successful(status: Column) -> Column:
    """Byte-exact test for a successful call; null status is not successful."""
    return F.coalesce(status == SUCCESSFUL, F.lit(False))
