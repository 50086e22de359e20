"""CSV exports as other programs write them, loaded and compared value by value."""

import csv
import datetime as dt

import pytest

from leadflow.plans.exports import load_export_folder
from leadflow.schemas import RAW_TABLES
from leadflow.sources.committed import read_unit
from leadflow.sources.tables import read_raw_tables


def write_folder(folder, tables, bom=False):
    """Every table in two files; the second has its columns reversed, all fields quoted and other line ends."""
    for name, rows in tables.items():
        (folder / name).mkdir(parents=True)
        columns = RAW_TABLES[name].fieldNames()
        for i, step in enumerate((1, -1)):
            with open(folder / name / f"part{i}.csv", "w", newline="", encoding="utf-8-sig" if i and bom else "utf-8") as file:
                out = csv.writer(file, lineterminator="\r\n" if i else "\n", quoting=csv.QUOTE_ALL if i else csv.QUOTE_MINIMAL)
                out.writerow(columns[::step])
                out.writerows([["" if v is None else v.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(v, dt.datetime) else v for v in row[::step]] for row in rows[i::2]])


@pytest.fixture
def rows(spark, odd_dir):
    """The small tables, with every kind of awkward text in some lead's city."""
    tables = {name: [tuple(r) for r in df.collect()] for name, df in read_raw_tables(spark, odd_dir).items()}
    odd = [' a, "b"\n c ', '"', ",", "\n", "x\r\ny", "\\", '\\"', "'", "#c", "É", None, "a\tb", "null", "  "]
    tables["leads"] += [(f"T{i}", i, None, text, None, None, None) for i, text in enumerate(odd)] * 2
    return tables


def test_every_value_arrives_unchanged(spark, rows, tmp_path):
    write_folder(tmp_path / "in", rows, bom=True)
    report = {(r.table_name, r.column_name): r for r in load_export_folder(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    for name, schema in RAW_TABLES.items():
        stored = read_unit(spark, f"{tmp_path}/out/{name}")
        assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in schema]
        expected = [tuple(None if v == "" else v for v in row) for row in rows[name]]
        assert sorted(map(tuple, stored.collect()), key=repr) == sorted(expected, key=repr)
        for i, column in enumerate(schema.fieldNames()):
            values = [row[i] for row in expected if row[i] is not None]
            counts = report[name, column]
            assert (counts.n_rows, counts.n_filled, counts.n_distinct) == (len(expected), len(values), len(set(values)))


@pytest.mark.parametrize("header", ["lead_id,age", "lead_id,reasons_for_not_interested_in_demo,reasons_for_not_interested_to_consider,reasons_for_not_interested_to_convert,extra",
                                    "lead_id,lead_id,reasons_for_not_interested_to_consider,reasons_for_not_interested_to_convert"])
def test_other_columns_fail_the_load(spark, rows, tmp_path, header):
    write_folder(tmp_path / "in", rows)
    (tmp_path / "in" / "reasons" / "part2.csv").write_text(header + "\n")
    with pytest.raises(ValueError, match="part2.csv"):
        load_export_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
