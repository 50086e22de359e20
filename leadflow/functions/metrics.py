"""Percentages computed exactly and rounded half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(n: Column, d: Column) -> Column:
    """Exact floor division of non-negative longs by positive longs."""
    return ((n - F.pmod(n, d)) / d).cast("long")


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator rounded half away from zero to 2 places.

    The rounding is done in integer arithmetic, so it is exact for any pair
    of counts (a double division would turn 23/4000 into 0.57 rather than
    0.58).  The result is null when the denominator is 0 or null.
    """
    a = numerator.cast("long")
    b = denominator.cast("long")
    hundredths = F.signum(a).cast("long") * _floor_div(F.abs(a) * 20000 + b, b * 2)
    return F.when(b != 0, hundredths / 100.0)


def ratio_pct_sql(a: str, b: str) -> str:
    """The same percentage as DuckDB SQL text, for oracle queries."""
    return (
        f"CASE WHEN ({b}) = 0 THEN NULL ELSE CAST(sign({a}) * ((abs({a}) * 20000 + ({b})) "
        f"// (2 * ({b}))) AS DOUBLE) / 100 END"
    )
