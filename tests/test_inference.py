"""Layout and types of delimited files that nobody declared."""

import datetime as dt
from pathlib import Path

import pytest

from goldleaf.plans.extracts import ingest_undeclared_csv
from goldleaf.sources.inference import column_types, detect_format, read_as_text, with_types
from goldleaf.sources.warehouse import Warehouse


def read(spark, folder, *contents):
    for i, content in enumerate(contents):
        Path(folder, f"part-{i}.csv").write_text(content, encoding="utf-8", newline="")
    layout = detect_format(spark, folder)
    text = read_as_text(spark, folder, layout)
    rows, profiles = column_types(text)
    return layout, rows, profiles, with_types(text, profiles)


@pytest.mark.parametrize("values, kind", [
    (["1", "-20", "007", ""], "bigint"),
    (["9223372036854775807", "-9223372036854775808"], "bigint"),
    (["9223372036854775808"], "string"),
    (["1", "2.5"], "string"),
    (["1", " 2"], "string"),
    (["+1"], "string"),
    (["٣"], "string"),
    (["2024-02-29", ""], "date"),
    (["2023-02-29"], "string"),
    (["2024-1-05"], "string"),
    (["2024-01-05 "], "string"),
    (["Yes", "no", "NO"], "boolean"),
    (["Yes", "true"], "string"),
    (["1", "Yes"], "string"),
    (["2024-01-05", "20240105"], "string"),
    (["", ""], "string"),
])
def test_type_fits_every_value(spark, values, kind):
    table = spark.createDataFrame([(v or None, "x") for v in values], "`odd.name` string, other string")
    rows, profiles = column_types(table)
    assert (rows, profiles[0].type, profiles[0].null_cells) == (len(values), kind, values.count(""))
    assert with_types(table, profiles).dtypes[0] == ("odd.name", kind)


@pytest.mark.parametrize("sep", [",", ";", "\t", "|"])
def test_separator_names_and_values(spark, scratch, sep):
    row = lambda *cells: sep.join(cells) + "\n"
    head = row("id", "note", "since", "active")
    layout, rows, profiles, table = read(
        spark, scratch, head + row("1", f'"a{sep}b,;|"', "2024-01-05", "Yes") + row("", " x ", "", "no"), head + row("-3", "", "2020-12-31", ""))
    assert (layout.separator, layout.names, layout.header, layout.multi_line) == (sep, ("id", "note", "since", "active"), True, False)
    assert rows == 3 and [p.type for p in profiles] == ["bigint", "string", "date", "boolean"]
    assert [p.null_cells for p in profiles] == [1, 1, 1, 1]
    assert sorted(table.collect(), key=str) == sorted([
        (1, f"a{sep}b,;|", dt.date(2024, 1, 5), True), (None, " x ", None, False), (-3, None, dt.date(2020, 12, 31), None)], key=str)


def test_fields_over_several_lines(spark, scratch):
    layout, rows, profiles, table = read(spark, scratch, 'id,note\n1,"first\nsecond ""quoted"""\n2,x\n')
    assert layout.multi_line and rows == 2
    assert table.where("id = 1").first().note == 'first\nsecond "quoted"'


def test_files_without_names(spark, scratch):
    layout, rows, profiles, _ = read(spark, scratch, "1;2024-01-05\n2;2024-01-06\n")
    assert layout.names == ("column_1", "column_2") and rows == 2 and [p.type for p in profiles] == ["bigint", "date"]


def test_header_alone_and_one_column(spark, scratch):
    layout, rows, profiles, _ = read(spark, scratch, "name\n")
    assert layout.names == ("name",) and rows == 0 and [(p.type, p.null_cells) for p in profiles] == [("string", 0)]


def test_lands_typed_bronze_tables(spark, scratch):
    folder = Path(scratch, "stock")
    folder.mkdir()
    (folder / "a.csv").write_text("sku|count\nx|5\ny|\n")
    warehouse = Warehouse(spark, f"{scratch}/warehouse", register=False)
    found = ingest_undeclared_csv(spark, {"stock": str(folder)}, warehouse)
    assert [tuple(r) for r in found.collect()] == [("stock", "sku", "string", 2, 0), ("stock", "count", "bigint", 2, 1)]
    stored = warehouse.read("bronze", "stock")
    assert stored.dtypes[:2] == [("sku", "string"), ("count", "bigint")] and stored.where("dwh_load_date IS NULL").count() == 0
