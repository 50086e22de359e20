"""Assignment cycles: the cycle calendar and the gaps between cycle dates.

The windows here run without a partition key, which Spark executes in a
single task.  They are applied only after ``distinct`` has reduced the
data to calendar dates (at most a few hundred per year), so that task
stays small however many assignments there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.dates import parse_date_text
from leadflow.operators.cleaning import valid_date_sql


def cycle_calendar(assignments: DataFrame) -> DataFrame:
    """Distinct (cycle, assignment date) pairs; unreadable dates become null."""
    return assignments.select(
        "cycle", parse_date_text(F.col("assigned_date")).alias("assigned_date")
    ).distinct()


def assignment_date_gaps(assignments: DataFrame) -> DataFrame:
    """Each distinct valid assignment date with the previous one and the gap in days."""
    dates = (
        assignments.select(parse_date_text(F.col("assigned_date")).alias("assigned_date"))
        .where(F.col("assigned_date").isNotNull())
        .distinct()
    )
    previous = F.lag("assigned_date").over(Window.orderBy("assigned_date"))
    return dates.withColumn("previous_unique_date", previous).withColumn(
        "days_difference", F.datediff("assigned_date", "previous_unique_date")
    )


def cycle_gaps(assignments: DataFrame) -> DataFrame:
    """Days between consecutive (cycle, date) pairs ordered by cycle, then date."""
    pairs = (
        cycle_calendar(assignments)
        .where(F.col("cycle").isNotNull() & F.col("assigned_date").isNotNull())
    )
    previous = F.lag("assigned_date").over(Window.orderBy("cycle", "assigned_date"))
    return pairs.withColumn("days_diff", F.datediff("assigned_date", previous))


# Reference SQL (DuckDB) over the raw assignments.
CYCLE_CALENDAR_SQL = (
    f"SELECT DISTINCT cycle, {valid_date_sql('assigned_date')} AS assigned_date FROM assignments"
)
ASSIGNMENT_DATE_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT {valid_date_sql('assigned_date')} AS assigned_date FROM assignments),
     o AS (SELECT assigned_date, lag(assigned_date) OVER (ORDER BY assigned_date) AS previous_unique_date
           FROM d WHERE assigned_date IS NOT NULL)
SELECT assigned_date, previous_unique_date,
       CAST(assigned_date - previous_unique_date AS INTEGER) AS days_difference
FROM o
"""
CYCLE_GAPS_SQL = f"""
WITH p AS (SELECT DISTINCT cycle, {valid_date_sql('assigned_date')} AS assigned_date FROM assignments),
     o AS (SELECT cycle, assigned_date, lag(assigned_date) OVER (ORDER BY cycle, assigned_date) AS prev
           FROM p WHERE cycle IS NOT NULL AND assigned_date IS NOT NULL)
SELECT cycle, assigned_date, CAST(assigned_date - prev AS INTEGER) AS days_diff FROM o
"""
