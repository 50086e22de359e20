"""The dashboard's lead table: spellings on hand-made rows, and its refresh by deliveries."""

import tempfile

import pytest
from pyspark.sql import functions as F

from leadflow.functions.spelling import with_one_spelling
from leadflow.operators.dashboard import dashboard_model
from leadflow.plans.refresh import apply_delivery
from leadflow.sources.committed import committed_units, read_unit, write_once
from leadflow.sources.tables import read_raw_tables

ORDER = ["leads", "demos", "reasons", "assignments", "interactions"]


@pytest.mark.parametrize("limit", [0, 1000])
def test_one_spelling_per_value(spark, limit):
    composed, decomposed = "Orléans", "Orléans"
    rows = [(composed,), (decomposed,), (decomposed,), (" ORL\u00c9ANS\t",), ("Orleans",), (None,), ("b",), ("B",), ("",), ("  ",)]
    found = with_one_spelling(spark.createDataFrame(rows, "city string"), ["city"], broadcast_spellings=limit)
    assert sorted(str(r.city) for r in found.collect()) == sorted(["None", "Orleans", "B", "B", "", ""] + [decomposed] * 4)


def model_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_deliveries_add_up_to_the_whole(spark, odd_dir):
    """Three deliveries, the first two by lead and the last with calls and reasons only; one is applied again after a stop."""
    tables = read_raw_tables(spark, odd_dir)
    part = F.pmod(F.xxhash64("lead_id"), F.lit(3))
    late = {name: part == 2 if name in ("reasons", "interactions") else F.lit(False) for name in ORDER}
    deliveries = [{n: df.where(~late[n] & (part != 1)) for n, df in tables.items()},
                  {n: df.where(~late[n] & (part == 1)) for n, df in tables.items()},
                  {n: df.where(late[n]) for n, df in tables.items()}]
    store = tempfile.mkdtemp(prefix="refresh-")
    write_once(deliveries[1]["leads"], f"{store}/rows/leads/b")  # a run that was stopped early
    before = []
    for i, (label, delivered) in enumerate(zip("abc", deliveries)):
        changes = apply_delivery(delivered, label, store)
        so_far = {n: tables[n].limit(0).union(df) for n, df in deliveries[0].items()}
        for other in deliveries[1:i + 1]:
            so_far = {n: df.union(other[n]) for n, df in so_far.items()}
        after = model_rows(read_unit(spark, f"{store}/model/{label}"))
        assert after == model_rows(dashboard_model(*(so_far[n] for n in ORDER)))
        assert sorted(r.lead_id for r in changes.collect()) == sorted({r[0] for r in set(before) ^ set(after)})
        again = apply_delivery(delivered, label, store)
        assert model_rows(again) == model_rows(changes)
        before = after
    assert len(committed_units(spark, f"{store}/model")) == 3
