"""Readers, loaders, catalog tables and streams on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T

from trxlens.operators.transactions import TRX_JSON_SCHEMA
from trxlens.sources import catalog, json_lines, sheets


def lines_df(spark, lines, col="value"):
    return spark.createDataFrame([(x,) for x in lines], f"{col} string")


def test_catalog_load_appends(spark):
    db = catalog.create_database(spark, "test")
    name = f"{db}.t"
    catalog.create_table(spark, name, "a INT, b STRING")
    catalog.create_table(spark, name, "a INT, b STRING")
    source = lines_df(spark, ["1\x01a", "2\x01\\N", "3\x01", "zz\x01q", "5", "6\x01e\x01extra"])
    catalog.load_text(spark, name, source)
    assert catalog.load_text(spark, name, source).count() == 12
    assert catalog.table_select(spark, name, "count(*) AS n, count(a) AS na WHERE b IS NOT NULL").first() == (8, 6)


def test_json_typed_read(spark):
    # Made-up export lines: reordered keys, quoted and decimal amounts, escapes, junk and blank lines.
    lines = [
        '{"TRX_AMT": 5, "CLT_COD": "c1", "CTY_NAM": "A", "TRX_DAT": "2024-01-01", "TRX_TIM": "10:00:00"}',
        ' {"CLT_COD": "c2", "TRX_AMT": "7", "CTY_NAM": "\\u9752", "extra": {"x": [1]}}\r',
        '{"CLT_COD": 3, "TRX_AMT": 7.5, "TRX_DAT": null}',
        '{"CLT_COD": "c4", "TRX_AMT": 99999999999999999999}',
        '[{"CLT_COD": "c5"}]',
        '{"CLT_COD": "c6"',
        "   ",
        "",
    ]
    got = json_lines.parse_json_lines(lines_df(spark, lines), TRX_JSON_SCHEMA).collect()
    assert len(got) == 6
    assert tuple(got[0]) == ("c1", "A", 5, "2024-01-01", "10:00:00", None)
    assert tuple(got[1])[:3] == ("c2", "青", None)
    assert tuple(got[2])[:3] == (None, None, None) and got[2]["corrupt_record"] is None
    assert got[3]["TRX_AMT"] is None and got[3]["CLT_COD"] == "c4"
    assert got[4]["corrupt_record"] == lines[4] and got[4]["CLT_COD"] is None
    assert got[5]["corrupt_record"] == lines[5]


def test_sheets_long_form(spark):
    # Made-up sheets: repeated and case-variant header names, padded names, short/long/empty lines.
    rows = [
        (1, "s1.csv", 1, "city,Amount,city,note"),
        (1, "s1.csv", 2, "Oslo,12"),
        (1, "s1.csv", 3, ""),
        (1, "s1.csv", 4, "Rome,3,Bari,n,extra"),
        (2, "s2.csv", 1, "Kind,kind, label "),
        (2, "s2.csv", 2, "a,b,c"),
        (3, "s3.csv", 1, "id"),
    ]
    lines = spark.createDataFrame(rows, "sheet_id long, sheet_name string, line_no int, line string")
    cells = sheets.sheet_cells(lines).orderBy("sheet_id", "line_no", "col_pos").collect()
    assert [(r[0], r[1], r[2], r[3], r[4]) for r in cells] == [
        (1, 2, 1, "city", "Oslo"), (1, 2, 2, "Amount", "12"), (1, 2, 3, "city", ""), (1, 2, 4, "note", ""),
        (1, 4, 1, "city", "Rome"), (1, 4, 2, "Amount", "3"), (1, 4, 3, "city", "Bari"), (1, 4, 4, "note", "n"),
        (2, 2, 1, "Kind", "a"), (2, 2, 2, "kind", "b"), (2, 2, 3, " label ", "c"),
    ]
    request = ["city", "Amount", "kind", "label", "city"]
    picked = sheets.sheet_select(lines, request).orderBy("sheet_id", "line_no", "col_pos").collect()
    assert [(r[0], r[1], r[2], r[4]) for r in picked] == [
        (1, 2, 1, "Oslo"), (1, 2, 2, "12"), (1, 4, 1, "Rome"), (1, 4, 2, "3"), (2, 2, 2, "b")
    ]
    with pytest.warns(UserWarning):
        _, missing = sheets.sheet_select_lenient(lines, request)
    got = sorted((r[0], r[2]) for r in missing.collect())
    assert got == [(1, "kind"), (1, "label"), (2, "Amount"), (2, "city"), (2, "label"),
                   (3, "Amount"), (3, "city"), (3, "kind"), (3, "label")]


def test_json_lines_hold_one_object_and_may_repeat_keys(spark):
    # Made-up lines: trailing text, two objects, an imitation of the end marker, repeated keys.
    lines = ['{"a":1} garbage', '{"a":1} {"a":2}', '{"a":1},{"a":2}', '{"a":1},"~end~"', '[{"a":1}]', '{"a":1}]', ' {"a":1,"b":0,"b":0,"a":2}\r', '{"a":3}']
    rows = json_lines.parse_json_lines(lines_df(spark, lines), "a INT").collect()
    assert [(r.a, r.corrupt_record is None) for r in rows] == [(None, False)] * 6 + [(2, True), (3, True)]


def test_integers_and_quotes_of_delimited_text(spark):
    name = f"{catalog.create_database(spark, 'test')}.t"
    catalog.create_table(spark, name, "a INT, b STRING")
    catalog.load_text(spark, name, lines_df(spark, ["12\r\x01x", "12\x01y"]))
    assert {r.b: r.a for r in catalog.table_scan(spark, name).collect()} == {"x": None, "y": 12}
    sheet = f"{name}_csv"
    catalog.create_file_table(spark, sheet, "a STRING, b STRING", "csv")
    catalog.load_csv(spark, sheet, lines_df(spark, ['"say ""hi"", you",1', '"N\\",2']))
    assert {r.b: r.a for r in catalog.table_scan(spark, sheet).collect()} == {"1": 'say ""hi"", you', "2": "N\\"}  # only the outer quotes go


def test_register_table_is_idempotent_and_strict(spark, sf001):
    from trxlens.sources.tables import table_path

    db = catalog.create_database(spark, "test")
    name = f"{db}.accounts"
    first = catalog.register_table(spark, name, table_path(sf001, "client_accounts"))
    again = catalog.register_table(spark, name, table_path(sf001, "client_accounts"))
    assert first.count() == again.count() > 0
    with pytest.raises(ValueError):
        catalog.register_table(spark, name, table_path(sf001, "city_regions"))
    with pytest.raises(Exception):
        catalog.table_scan(spark, f"{db}.no_such_table").count()


def test_json_view_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="trxlens-view-")
    path = os.path.join(folder, "rows.json")
    # Made-up records: nested arrays of structs and a missing field.
    with open(path, "w") as handle:
        handle.write('{"id": 2, "people": [{"first": "Ann"}, {"first": null}]}\n{"id": 1}\n')
    view = json_lines.register_json_view(spark, path, "made_up_people")
    assert view.columns == ["id", "people"]
    rows = spark.sql("SELECT id, people.first AS firsts FROM made_up_people ORDER BY id").collect()
    assert [(r["id"], r["firsts"]) for r in rows] == [(1, None), (2, ["Ann", None])]
    assert spark.catalog.tableExists("made_up_people")


def test_deeply_nested_fields_are_listed(spark):
    line = '{"a":' * 3000 + "1.5" + "}" * 3000
    found = json_lines.field_inventory(spark.createDataFrame([(line,)], "line string"))
    assert found.groupBy("json_type").count().collect() and found.count() == 3000
    assert found.where("json_type = 'decimal'").count() == 1
