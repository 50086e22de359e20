"""Property tests of the exact percentage and the strict date parser."""

import datetime as dt
import re
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadflow.functions.dates import parse_date_text
from leadflow.functions.metrics import pct


def exact_pct(a: int, b: int):
    if b == 0:
        return None
    x = Fraction(100 * a, b)
    hundredths = abs(x) * 100
    rounded = int(hundredths) + (1 if hundredths - int(hundredths) >= Fraction(1, 2) else 0)
    return (rounded if x >= 0 else -rounded) / 100


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**6, 10**6), st.integers(0, 10**6)), min_size=1, max_size=200))
def test_pct_matches_exact_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r.p for r in df.select(pct(F.col("a"), F.col("b")).alias("p")).collect()]
    assert got == [exact_pct(a, b) for a, b in pairs]


def python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    month, day, year = (int(x) for x in text.split("/"))
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


date_like = st.one_of(
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", st.integers(0, 13), st.integers(0, 32), st.integers(1999, 2031)),
    st.builds(lambda m, d, y: f"{m:02d}/{d:02d}/{y}", st.integers(1, 12), st.integers(1, 31), st.integers(2020, 2024)),
    st.text(alphabet="0123456789/ .-", max_size=12),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(date_like, min_size=1, max_size=200))
def test_parse_date_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_date_text(F.col("t")).alias("d")).collect()]
    assert got == [python_date(t) for t in texts]
