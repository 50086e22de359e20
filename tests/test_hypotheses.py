"""Chi-square tests against tabled values, SQL and a table worked out by hand."""

import numpy as np
import pytest

from leadflow.operators import hypotheses
from leadflow.plans import jobs
from leadflow.schemas import ASSIGNMENTS, INTERACTIONS, LEADS
from oracle import assert_same

# Published critical values of the chi-square distribution: (statistic, degrees of freedom, chance).
TABLED = [(3.841458820694124, 1, 0.05), (5.991464547107979, 2, 0.05), (7.814727903251179, 3, 0.05), (18.307038053275146, 10, 0.05),
          (6.634896601021213, 1, 0.01), (124.34211340400407, 100, 0.05), (1074.6794488038065, 1000, 0.05), (0.0, 4, 1.0)]


@pytest.mark.parametrize("statistic, degrees, chance", TABLED)
def test_chance_equals_tables(statistic, degrees, chance):
    assert hypotheses.chance_of_at_least(statistic, degrees) == pytest.approx(chance, abs=1e-9)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_statistics_match_sql(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    assert_same(jobs.conversion_hypothesis_tests(spark, data_dir).drop("p_value"), data_dir, hypotheses.CONVERSION_TESTS_SQL)


def test_made_up_leads(spark):
    """30 women of whom 10 convert, 20 men of whom 14 do; every lead has one city, no lead an age."""
    people = [(f"F{i}", None, "F", "X", None, None, None) for i in range(30)] + [(f"M{i}", None, "M", "X", None, None, None) for i in range(20)]
    leads = spark.createDataFrame(people + people[:7], LEADS)
    calls = [(i, p[0], "conversion", None, None, None, None) for i, p in enumerate(people[:10] + people[30:44])]
    found = {r.attribute: r for r in hypotheses.conversion_tests(leads, spark.createDataFrame(calls, INTERACTIONS)).collect()}
    gender = found["gender"]
    assert (gender.n_units, gender.n_values) == (50, 2)
    assert gender.chi_square == pytest.approx(50 * (10 * 6 - 20 * 14) ** 2 / (30 * 20 * 24 * 26))
    assert gender.p_value == pytest.approx(0.01098, abs=1e-4)
    assert (found["current_city"].n_values, found["current_city"].chi_square, found["current_city"].p_value) == (1, None, None)
    assert (found["age"].n_units, found["age"].n_values, found["age"].cramers_v) == (0, 0, None)


def test_intervals_match_a_plain_bootstrap(spark):
    """Made-up cycles of 400, 50 and 7 leads, of whom 30, 10 and none convert; one lead is in two cycles."""
    sizes = {1: (400, 30), 2: (50, 10), 5: (7, 0)}
    members = [(c, f"{c}-{i}") for c, (n, _) in sizes.items() for i in range(n)]
    members[-1] = (5, "2-49")
    assigned = spark.createDataFrame([("S", "J", None, c, lead) for c, lead in members + members[:9] + [(None, "1-1")]], ASSIGNMENTS)
    calls = spark.createDataFrame([(i, f"{c}-{i}", "conversion", None, None, None, None) for c, (_, n) in sizes.items() for i in range(n)], INTERACTIONS)
    found = {(r.cycle, r.other_cycle): r for r in hypotheses.cycle_intervals(assigned, calls).collect()}
    assert found.keys() == {(1, 2), (1, 5), (2, 5)}
    assert [found[k].difference for k in sorted(found)] == [12.5, -7.5, -20.0]
    rng = np.random.default_rng(0)
    leads = {c: np.arange(n) < k for c, (n, k) in sizes.items()}
    for (a, b), r in found.items():
        drawn = [100 * (rng.choice(leads[b], len(leads[b])).mean() - rng.choice(leads[a], len(leads[a])).mean()) for _ in range(4000)]
        low, high = np.percentile(drawn, [1, 5]), np.percentile(drawn, [95, 99])
        assert low[0] - 1e-9 <= r.low <= low[1] + 1e-9 and high[0] - 1e-9 <= r.high <= high[1] + 1e-9
    again = hypotheses.cycle_intervals(assigned.repartition(7), calls)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, found.values()))
    assert hypotheses.cycle_intervals(assigned.limit(0), calls).count() == 0
