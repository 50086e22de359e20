"""Profiling of the raw tables: shapes, nulls, duplicates, summaries, domains.

Profiles of several tables are unions of one small aggregate per table,
and per-column profiles unpivot a table into (column, value) pairs so
that one partial aggregation serves every column.

Exact quartiles use :func:`exact_quantiles`, which never holds a whole
column in one task: an approximate quantile sketch brackets each target
rank, and only the values inside the bracket are ranked exactly.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from leadflow.functions.dates import parse_date_text
from leadflow.functions.spread import count_copies, in_parts

# Columns with fewer values than this are ranked in full; above it the
# approximate sketch (relative error 1/SKETCH_ACCURACY) brackets each rank.
EXACT_BELOW = 100_000
SKETCH_ACCURACY = 100_000
BRACKET = 4.0 / SKETCH_ACCURACY


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of each table."""
    return union_all(
        [
            df.agg(F.count("*").alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
            )
            for name, df in tables.items()
        ]
    )


def null_counts(name: str, df: DataFrame) -> DataFrame:
    """Null count of every column of one table, in one pass."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return wide.unpivot([], df.columns, "column_name", "n_null").select(
        F.lit(name).alias("table_name"), "column_name", "n_null"
    )


def profile_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([null_counts(n, df) for n, df in tables.items()])


def profile_schema(tables: dict[str, DataFrame]) -> DataFrame:
    """Position, Spark type name and non-null count of each column."""
    frames = []
    for name, df in tables.items():
        wide = df.agg(*[F.count(c).alias(c) for c in df.columns])
        positions = F.create_map(*[x for i, c in enumerate(df.columns) for x in (F.lit(c), F.lit(i + 1))])
        types = F.create_map(*[x for f in df.schema.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
        frames.append(
            wide.unpivot([], df.columns, "column_name", "n_non_null").select(
                F.lit(name).alias("table_name"),
                positions[F.col("column_name")].alias("position"),
                "column_name",
                types[F.col("column_name")].alias("data_type"),
                "n_non_null",
            )
        )
    return union_all(frames)


def duplicate_keys(tables: dict[str, DataFrame], key: str = "lead_id") -> DataFrame:
    """Rows beyond the first per key value: rows minus distinct keys."""
    return union_all(
        [
            df.agg((F.count("*") - F.count_distinct(key)).alias("n_duplicates")).select(
                F.lit(name).alias("table_name"), "n_duplicates"
            )
            for name, df in tables.items()
        ]
    )


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Rows minus distinct whole rows (nulls equal nulls), as one row.

    Copies collapse within small parts of the table first, so a row repeated
    very many times costs one row per part, and no task holds many rows.
    """
    return count_copies([in_parts(df)]).agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("n_duplicates"))


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        [duplicate_row_count(df).select(F.lit(n).alias("table_name"), "n_duplicates") for n, df in tables.items()]
    )


def exact_quantiles(values: DataFrame, keys: list[str], qs: list[float],
                    exact_below: int = EXACT_BELOW) -> dict[tuple, list[float]]:
    """Linearly interpolated quantiles of ``v`` per group of ``keys``: position (n-1)*q.

    ``values`` has the ``keys`` and a double column ``v``; the keys must
    form few groups (such as column names), because the result is a small
    dict ``{key values: [quantile per q]}``.  No group is ever sorted whole:

    1. One aggregate gives, per group, the count and a bracket [lo, hi] per
       quantile: the whole range for groups under ``exact_below`` values,
       else sketch quantiles at q -/+ BRACKET, which provably enclose the
       order statistics at ranks floor and ceil of the position.
    2. Values are counted per bracket and distinct value, those below the
       bracket as one count; a running count over each bracket's distinct
       values (one window partition per bracket) locates the two order
       statistics.
    """
    v = values.where(F.col("v").isNotNull())
    probs = sorted({min(1.0, max(0.0, q + d)) for q in qs for d in (-BRACKET, BRACKET)})
    stats = v.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.min("v").alias("_min"),
        F.max("v").alias("_max"),
        F.percentile_approx("v", probs, SKETCH_ACCURACY).alias("_sketch"),
    ).collect()

    def at(row, p: float) -> float:
        return row["_sketch"][probs.index(min(1.0, max(0.0, p)))]

    def in_group(key_values) -> Column:
        cond = F.lit(True)
        for k, val in zip(keys, key_values):
            cond = cond & F.col(k).eqNullSafe(F.lit(val))
        return cond

    brackets = []
    for row in stats:
        small = row["n"] < exact_below
        for q in qs:
            lo = row["_min"] if small else at(row, q - BRACKET)
            hi = row["_max"] if small else at(row, q + BRACKET)
            brackets.append((tuple(row[k] for k in keys), (row["n"] - 1) * q, lo, hi))
    if not brackets:
        return {}
    # Each value joins every bracket of its group it reaches: as itself when
    # inside, as null when below it.  Equal values (and all values below a
    # bracket) collapse into one (bracket, value, count) row before the
    # shuffle, so neither a frequent value nor the bulk under a bracket is
    # ever sorted row by row.  Nulls sort first, so the running count of a
    # value is the absolute number of values before it in its group.
    entries = v.select(
        F.explode(F.filter(
            F.array(*[
                F.when(in_group(kv) & (F.col("v") <= F.lit(hi)),
                       F.struct(F.lit(j).alias("_j"),
                                F.when(F.col("v") >= F.lit(lo), F.col("v")).alias("v")))
                for j, (kv, _, lo, hi) in enumerate(brackets)
            ]),
            lambda x: x.isNotNull(),
        )).alias("_e"),
    ).select("_e._j", "_e.v")
    tallies = entries.groupBy("_j", "v").agg(F.count("*").alias("_n"))
    running = Window.partitionBy("_j").orderBy(F.col("v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = tallies.withColumn("_before", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    wanted = F.lit(False)
    for j, (_, pos, _, _) in enumerate(brackets):
        for rank in {math.floor(pos), math.ceil(pos)}:
            covers = (F.col("_before") <= rank) & (F.lit(rank) < F.col("_before") + F.col("_n"))
            wanted = wanted | ((F.col("_j") == j) & F.col("v").isNotNull() & covers)
    hits = ranked.where(wanted).select("_j", "_before", "_n", "v").collect()

    def order_stat(j: int, rank: int) -> float:
        return next(r["v"] for r in hits if r["_j"] == j and r["_before"] <= rank < r["_before"] + r["_n"])

    result: dict[tuple, list[float]] = {}
    for j, (kv, pos, _, _) in enumerate(brackets):
        v_lo, v_hi = order_stat(j, math.floor(pos)), order_stat(j, math.ceil(pos))
        result.setdefault(kv, []).append(v_lo + (v_hi - v_lo) * (pos - math.floor(pos)))
    return result


def by_group(keys: list[str], per_group: dict[tuple, list[float]], i: int) -> Column:
    """The ``i``-th value of :func:`exact_quantiles` for each row's group, as a column."""
    expr = F.lit(None).cast("double")
    for kv, vals in per_group.items():
        cond = F.lit(True)
        for k, val in zip(keys, kv):
            cond = cond & F.col(k).eqNullSafe(F.lit(val))
        expr = F.when(cond, F.lit(vals[i])).otherwise(expr)
    return expr


NUMERIC_TYPES = (IntegerType, LongType)


def numeric_long(tables: dict[str, DataFrame]) -> DataFrame:
    """All integer columns of all tables as (table_name, column_name, v)."""
    frames = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
        if cols:
            frames.append(
                df.select(*[F.col(c).cast("double").alias(c) for c in cols])
                .unpivot([], cols, "column_name", "v")
                .select(F.lit(name).alias("table_name"), "column_name", "v")
            )
    return union_all(frames)


def describe_numeric(tables: dict[str, DataFrame], exact_below: int = EXACT_BELOW) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of every integer column."""
    long = numeric_long(tables).where(F.col("v").isNotNull())
    keys = ["table_name", "column_name"]
    quarts = exact_quantiles(long, keys, [0.25, 0.5, 0.75], exact_below)
    basic = long.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    return basic.select(
        *keys, "n", "mean", "std", "min",
        *[by_group(keys, quarts, i).alias(name) for i, name in enumerate(["p25", "p50", "p75"])],
        "max",
    )


def _days_to_ntz(days: Column) -> Column:
    """A day number since 1970-01-01 (fractional) as a timestamp without time zone."""
    whole = F.floor(days)
    micros = F.floor((days - whole) * F.lit(86_400_000_000)).cast("long")
    base = F.date_from_unix_date(whole.cast("int")).cast("timestamp_ntz")
    seconds = (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return base + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def _mean_day_to_ntz(total: Column, n: Column) -> Column:
    """total / n days since 1970-01-01, cut to the microsecond in whole numbers."""
    whole = (total - F.pmod(total, n)) / n  # exact: a multiple of n, and day numbers are small
    micros = F.call_function("div", F.pmod(total, n).cast("decimal(38,0)") * F.lit(86_400_000_000), n)
    return _days_to_ntz(whole) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (micros / F.lit(1_000_000)).cast("decimal(18,6)"))


def describe_dates(demos: DataFrame, col: str = "demo_watched_date", exact_below: int = EXACT_BELOW) -> DataFrame:
    """Count, mean, extremes and quartiles of a parsed date column, as timestamps."""
    days = demos.select(
        F.lit(col).alias("column_name"),
        F.unix_date(parse_date_text(F.col(col))).cast("double").alias("v"),
    ).where(F.col("v").isNotNull())
    quarts = exact_quantiles(days, ["column_name"], [0.25, 0.5, 0.75], exact_below)
    basic = days.groupBy("column_name").agg(
        F.count("*").alias("n"), F.sum(F.col("v").cast("long")).alias("total"), F.min("v").alias("min"), F.max("v").alias("max")
    )
    quartile = {name: by_group(["column_name"], quarts, i) for i, name in enumerate(["p25", "p50", "p75"])}
    return basic.select(
        "column_name",
        "n",
        _mean_day_to_ntz(F.col("total"), F.col("n")).alias("mean"),
        _days_to_ntz(F.col("min")).alias("min"),
        *[_days_to_ntz(quartile[n]).alias(n) for n in ["p25", "p50", "p75"]],
        _days_to_ntz(F.col("max")).alias("max"),
    )


def describe_categorical(tables: dict[str, DataFrame]) -> DataFrame:
    """Count, distinct count, commonest value and its frequency of every text column."""
    texts = {name: df.select(*[f.name for f in df.schema if isinstance(f.dataType, StringType)]) for name, df in tables.items()}
    names = [(name, c) for name, df in texts.items() for c in df.columns]
    columns = next(iter(tables.values())).sparkSession.createDataFrame(names, "table_name string, column_name string")
    counts = counted_values(texts, readable=False).where("value IS NOT NULL").withColumnRenamed("_n", "cnt")
    summary = counts.groupBy("table_name", "column_name").agg(
        F.sum("cnt").alias("n"),
        F.count("*").alias("n_unique"),
        F.min_by(F.struct("value", "cnt"), F.struct(-F.col("cnt"), F.col("value"))).alias("_top"),
    )
    return columns.join(summary, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"),
        F.col("_top.value").alias("top"),
        F.col("_top.cnt").alias("freq"),
    )


def value_text(col: Column, data_type) -> Column:
    """Text form of a value: strings as they are, integers in decimal, timestamps in UTC.

    Timestamps read ``yyyy-MM-dd HH:mm:ss`` plus, when not whole seconds,
    a dot and the fraction without trailing zeros.
    """
    if isinstance(data_type, TimestampType):
        utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), col.cast("timestamp_ntz"))
        text = F.date_format(utc, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        return F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", "")
    return col.cast("string")


def counted_values(tables: dict[str, DataFrame], readable: bool = True) -> DataFrame:
    """Every distinct value of every column as (table_name, column_name, value text) and its number of rows ``_n``.

    Tables are dealt in small parts before their columns are taken apart, so
    no task holds the values of a whole file.  With ``readable`` false, values are plain string casts: still one text
    per distinct value, which is all that counting distinct values needs.
    """
    frames = []
    for name, df in tables.items():
        texts = in_parts(df).select("_part", *[
            (value_text(F.col(f.name), f.dataType) if readable else F.col(f.name).cast("string")).alias(f.name)
            for f in df.schema.fields
        ])
        # Unlike unpivot, inline leaves rows known to be dealt by part, so they aren't dealt again.
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in df.columns])
        frames.append(texts.select(F.lit(name).alias("table_name"), F.inline(values), "_part"))
    return count_copies(frames)


def distinct_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct values of every column; null is a value."""
    return counted_values(tables).drop("_n")


def value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls and distinct values of every column; none for a table without rows.

    Each distinct value is counted first, and the totals then add up one
    row per distinct value.
    """
    return counted_values(tables, readable=False).groupBy("table_name", "column_name").agg(
        F.sum("_n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("n_null"),
        F.count("value").alias("n_distinct"),
    )


def profile_all_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, null count, distinct values and duplicate rows of every column."""
    schema_rows = []
    for name, df in tables.items():
        for i, f in enumerate(df.schema.fields):
            schema_rows.append((name, f.name, i + 1, f.dataType.simpleString()))
    spark = next(iter(tables.values())).sparkSession
    schema = spark.createDataFrame(
        schema_rows, "table_name string, column_name string, position int, data_type string"
    )
    dups = duplicate_rows(tables).withColumnRenamed("n_duplicates", "n_duplicate_rows")
    return (
        schema.join(value_counts(tables), ["table_name", "column_name"])
        .join(dups, "table_name")
        .select("table_name", "column_name", "position", "data_type", "n_rows", "n_null", "n_distinct",
                "n_duplicate_rows")
    )


def box_stats(demos: DataFrame, col: str = "watched_percentage", whis: float = 1.5,
              exact_below: int = EXACT_BELOW) -> DataFrame:
    """Quartiles, whiskers at ``whis`` IQR and the outlier count of one column."""
    values = demos.select(F.lit(col).alias("column_name"), F.col(col).cast("double").alias("v")).where(
        F.col("v").isNotNull()
    )
    quarts = exact_quantiles(values, ["column_name"], [0.25, 0.5, 0.75], exact_below)
    if not quarts:
        q1 = median = q3 = None
        low = high = None
    else:
        q1, median, q3 = quarts[(col,)]
        low, high = q1 - whis * (q3 - q1), q3 + whis * (q3 - q1)

    def lit(x):
        return F.lit(x).cast("double")

    return values.agg(
        lit(q1).alias("q1"),
        lit(median).alias("median"),
        lit(q3).alias("q3"),
        F.min(F.when(F.col("v") >= lit(low), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= lit(high), F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < lit(low)) | (F.col("v") > lit(high))).alias("n_outliers"),
    )


# Reference SQL (DuckDB) over the raw tables.
_TABLES = ["leads", "demos", "reasons", "assignments", "interactions"]
_COLUMNS = {
    "leads": ["lead_id", "age", "gender", "current_city", "current_education", "parent_occupation",
              "lead_gen_source"],
    "demos": ["lead_id", "demo_watched_date", "language", "watched_percentage"],
    "reasons": ["lead_id", "reasons_for_not_interested_in_demo", "reasons_for_not_interested_to_consider",
                "reasons_for_not_interested_to_convert"],
    "assignments": ["snr_sm_id", "jnr_sm_id", "assigned_date", "cycle", "lead_id"],
    "interactions": ["call_id", "lead_id", "lead_stage", "call_done_date", "call_status", "call_reason",
                     "logged_at"],
}
_INTEGER_COLUMNS = [("leads", "age"), ("demos", "watched_percentage"), ("assignments", "cycle"),
                    ("interactions", "call_id")]
_STRING_COLUMNS = [(t, c) for t, cs in _COLUMNS.items() for c in cs
                   if (t, c) not in _INTEGER_COLUMNS and c != "logged_at"]

PROFILE_SHAPE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, {len(_COLUMNS[t])} AS n_columns FROM {t}" for t in _TABLES
)
PROFILE_NULLS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM {t}"
    for t in _TABLES for c in _COLUMNS[t]
)
DUPLICATE_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) - count(DISTINCT lead_id) AS n_duplicates FROM {t}"
    for t in ["leads", "reasons"]
)
DUPLICATE_ROWS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))"
    f" AS n_duplicates" for t in ["demos", "reasons", "assignments", "interactions"]
)
DESCRIBE_NUMERIC_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, "
    f"stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, "
    f"quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM {t}"
    for t, c in _INTEGER_COLUMNS
)
DESCRIBE_CATEGORICAL_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
       (SELECT count({c}) FROM {t}) AS n, (SELECT count(DISTINCT {c}) FROM {t}) AS n_unique,
       (SELECT arg_min(v, (-n, v)) FROM (SELECT {c} AS v, count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY 1))
         AS top,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c})) AS freq"""
    for t, c in _STRING_COLUMNS
)
BOX_STATS_SQL = """
WITH v AS (SELECT CAST(watched_percentage AS DOUBLE) AS v FROM demos WHERE watched_percentage IS NOT NULL),
     q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
           FROM v),
     f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT q1, median, q3, min(v) FILTER (WHERE v >= lo) AS whisker_low, max(v) FILTER (WHERE v <= hi) AS whisker_high,
       count(*) FILTER (WHERE v < lo OR v > hi) AS n_outliers
FROM v, f GROUP BY q1, median, q3
"""

# DuckDB type names of the raw columns as Spark names them.
_SPARK_TYPE_SQL = (
    "CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' "
    "WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END"
)
PROFILE_SCHEMA_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, "
    f"(SELECT {_SPARK_TYPE_SQL} FROM information_schema.columns WHERE table_name = '{t}' AND column_name = '{c}')"
    f" AS data_type, count({c}) AS n_non_null FROM {t}"
    for t in _TABLES for i, c in enumerate(_COLUMNS[t])
)


def _text_sql(c: str) -> str:
    if c == "logged_at":
        return (
            "regexp_replace(regexp_replace(strftime(timezone('UTC', logged_at), '%Y-%m-%d %H:%M:%S.%f'), "
            "'0+$', ''), '\\.$', '')"
        )
    return f"CAST({c} AS VARCHAR)"


DISTINCT_VALUES_SQL = "\nUNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS table_name, '{c}' AS column_name, {_text_sql(c)} AS value FROM {t}"
    for t in ["leads", "demos", "interactions", "assignments"] for c in _COLUMNS[t]
)
PROFILE_ALL_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
    f"(SELECT {_SPARK_TYPE_SQL} FROM information_schema.columns WHERE table_name = '{t}' AND column_name = '{c}')"
    f" AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(DISTINCT {c}) AS n_distinct, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_duplicate_rows FROM {t}"
    for t in _TABLES for i, c in enumerate(_COLUMNS[t])
)
