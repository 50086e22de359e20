"""Data quality: rows that refer to unknown leads and rows that break value rules.

Both checks return a small summary and can write the offending rows to
a quarantine folder, tagged with their table (and rule), for review.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.dates import is_rejected_date_text
from leadflow.schemas import DATE_COLUMNS

CHILD_TABLES = ["demos", "reasons", "assignments", "interactions"]


def known_leads(leads: DataFrame) -> DataFrame:
    return leads.select("lead_id").where(F.col("lead_id").isNotNull()).distinct()


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, lead_id, rows) for ids of child tables missing from the lead table.

    Each child table is first reduced to one row per lead id (a partial
    aggregation that absorbs a hot lead), then matched against the known
    ids, so the join handles one row per id.  The match is an outer join
    kept where no known id was found: an anti join here would be moved
    below the aggregation by the optimizer and shuffle every raw row.
    """
    known = known_leads(tables["leads"])
    per_table = [
        tables[t]
        .groupBy("lead_id")
        .agg(F.count("*").alias("n_rows"))
        .select(F.lit(t).alias("table_name"), "lead_id", "n_rows")
        for t in CHILD_TABLES
    ]
    counts = reduce(lambda a, b: a.unionByName(b), per_table)
    matched = counts.join(known.withColumn("_known", F.lit(True)), "lead_id", "left")
    return matched.where(F.col("_known").isNull()).select("table_name", "lead_id", "n_rows")


# Orphan ids of a table are broadcast to its rows when there are at most
# this many of them; beyond that the rows are matched by a shuffle join.
BROADCAST_IDS = 100_000


def orphan_ids(child: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct non-null ids of ``child`` missing from ``known``, found on the distinct ids only."""
    ids = child.select("lead_id").where(F.col("lead_id").isNotNull()).distinct()
    matched = ids.join(known.withColumn("_known", F.lit(True)), "lead_id", "left")
    return matched.where(F.col("_known").isNull()).select("lead_id")


def orphan_quarantine(tables: dict[str, DataFrame], broadcast_ids: int = BROADCAST_IDS) -> dict[str, DataFrame]:
    """The raw orphan rows of each child table (rows with a null id included).

    Orphan ids are usually few.  They are found on the distinct ids of
    each table and counted: up to ``broadcast_ids`` of them are broadcast,
    so the child rows are filtered where they are read and never shuffled;
    beyond that the rows are anti-joined with the known ids.
    """
    known = known_leads(tables["leads"])
    orphans_of = {t: orphan_ids(tables[t], known) for t in CHILD_TABLES}
    # One job counts the orphan ids of every table.
    tagged = reduce(lambda a, b: a.unionByName(b), [o.withColumn("_t", F.lit(t)) for t, o in orphans_of.items()])
    sizes = {r["_t"]: r["n"] for r in tagged.groupBy("_t").agg(F.count("*").alias("n")).collect()}
    out = {}
    for t in CHILD_TABLES:
        orphans = orphans_of[t]
        if sizes.get(t, 0) <= broadcast_ids:
            marked = tables[t].join(F.broadcast(orphans.withColumn("_orphan", F.lit(True))), "lead_id", "left")
            out[t] = marked.where(F.col("_orphan") | F.col("lead_id").isNull()).select(*tables[t].columns)
        else:
            out[t] = tables[t].join(known, "lead_id", "left_anti").select(*tables[t].columns)
    return out


def rule_checks(tables: dict[str, DataFrame]) -> dict[str, dict[str, Column]]:
    """Per table, the value rules as boolean expressions (true = rule broken)."""
    rules = {
        "leads": {
            "age_above_25": F.col("age") > 25,
            "age_null": F.col("age").isNull(),
        },
        "demos": {
            "watch_above_100": F.col("watched_percentage") > 100,
            "bad_date": is_rejected_date_text(F.col(DATE_COLUMNS["demos"])),
        },
        "assignments": {
            "bad_date": is_rejected_date_text(F.col(DATE_COLUMNS["assignments"])),
            "cycle_null": F.col("cycle").isNull(),
        },
        "interactions": {
            "bad_date": is_rejected_date_text(F.col(DATE_COLUMNS["interactions"])),
            "stage_null": F.col("lead_stage").isNull(),
            "status_null": F.col("call_status").isNull(),
        },
    }
    return {t: {r: F.coalesce(c, F.lit(False)) for r, c in rs.items()} for t, rs in rules.items() if t in tables}


def invalid_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each value rule, per table and rule; zero counts included."""
    frames = []
    for table, rules in rule_checks(tables).items():
        wide = tables[table].agg(*[F.count_if(c).alias(r) for r, c in rules.items()])
        frames.append(
            wide.unpivot([], list(rules), "rule", "n_rows").select(
                F.lit(table).alias("table_name"), "rule", "n_rows"
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def invalid_quarantine(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Offending rows of each table, one row per (row, broken rule), with the rule."""
    out = {}
    for table, rules in rule_checks(tables).items():
        broken = F.filter(
            F.array(*[F.when(c, F.lit(r)) for r, c in rules.items()]), lambda x: x.isNotNull()
        )
        out[table] = (
            tables[table]
            .withColumn("rule", F.explode(broken))
            .select("rule", *tables[table].columns)
        )
    return out


def write_quarantine(frames: dict[str, DataFrame], folder: str) -> None:
    """Write each table's quarantined rows as Parquet under ``folder/<table>``."""
    for table, df in frames.items():
        df.write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/{table}")


# Reference SQL (DuckDB) over the raw tables.
ORPHAN_ROWS_SQL = """
WITH c AS (
  SELECT 'demos' AS table_name, lead_id FROM demos
  UNION ALL SELECT 'reasons', lead_id FROM reasons
  UNION ALL SELECT 'assignments', lead_id FROM assignments
  UNION ALL SELECT 'interactions', lead_id FROM interactions)
SELECT table_name, lead_id, count(*) AS n_rows FROM c
WHERE NOT EXISTS (SELECT 1 FROM leads l WHERE l.lead_id = c.lead_id)
GROUP BY 1, 2
"""

_BAD = (
    "({c} IS NOT NULL AND (NOT regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "OR try_strptime({c}, '%m/%d/%Y') IS NULL))"
)

INVALID_ROWS_SQL = f"""
SELECT 'leads' AS table_name, 'age_above_25' AS rule, count(*) FILTER (WHERE age > 25) AS n_rows FROM leads
UNION ALL SELECT 'leads', 'age_null', count(*) FILTER (WHERE age IS NULL) FROM leads
UNION ALL SELECT 'demos', 'watch_above_100', count(*) FILTER (WHERE watched_percentage > 100) FROM demos
UNION ALL SELECT 'demos', 'bad_date', count(*) FILTER (WHERE {_BAD.format(c='demo_watched_date')}) FROM demos
UNION ALL SELECT 'assignments', 'bad_date', count(*) FILTER (WHERE {_BAD.format(c='assigned_date')}) FROM assignments
UNION ALL SELECT 'assignments', 'cycle_null', count(*) FILTER (WHERE cycle IS NULL) FROM assignments
UNION ALL SELECT 'interactions', 'bad_date', count(*) FILTER (WHERE {_BAD.format(c='call_done_date')}) FROM interactions
UNION ALL SELECT 'interactions', 'stage_null', count(*) FILTER (WHERE lead_stage IS NULL) FROM interactions
UNION ALL SELECT 'interactions', 'status_null', count(*) FILTER (WHERE call_status IS NULL) FROM interactions
"""
