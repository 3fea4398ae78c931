"""The command line's verb phrases, run against small files and tables built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from trxlens.cli import dispatch


def test_transaction_verbs_on_json(spark):
    folder = tempfile.mkdtemp(prefix="trxlens-cli-")
    path = os.path.join(folder, "trx.json")
    # Made-up log lines in the JSON export layout, one of them unreadable.
    lines = [
        '{"CLT_COD": "c1", "CTY_NAM": "A", "TRX_AMT": 10, "TRX_DAT": "2024-01-29", "TRX_TIM": "10:00:00"}',
        '{"CLT_COD": "c2", "CTY_NAM": "B", "TRX_AMT": 30, "TRX_DAT": "2024/01/30", "TRX_TIM": "21.30.00"}',
        '{"CLT_COD": "c3", "CTY_NAM": "B", "TRX_AMT": 99, "TRX_DAT": "2023-01-30", "TRX_TIM": "21:30:00"}',
        "{broken",
    ]
    with open(path, "w") as handle:
        handle.write("\n".join(lines) + "\n")
    as_of = dt.date(2024, 1, 30)
    assert dispatch(spark, ["select", "count", "from", path, "where", "7"], as_of).first()[0] == 2
    assert dispatch(spark, ["select", "sum", "from", path, "where", "7"], as_of).first()[0] == 40
    assert dispatch(spark, ["select", "median", "from", path, "where", "7"], as_of).first()[0] == 20.0
    assert dispatch(spark, ["select", "mean", "from", path, "where", "7", "trade"], as_of).first()[0] == 2 / 7
    assert dispatch(spark, ["select", "mean", "from", path, "where", "7", "single"], as_of).first()[0] == 20.0
    top = dispatch(spark, ["select", "session", "from", path, "where", "7"], as_of).orderBy("rank").collect()
    assert [(r["slot"], r["trx_count"]) for r in top] == [(5, 1), (10, 1), (0, 0)]


def test_catalog_verbs(spark):
    folder = tempfile.mkdtemp(prefix="trxlens-cli-")
    text = os.path.join(folder, "rows.txt")
    with open(text, "w") as handle:
        handle.write("1\x01a\n2\x01b\n3\x01\\N\n")
    db = "cli_" + os.path.basename(folder).replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{folder}/db'")
    dispatch(spark, ["create", f"{db}.t", "from", "k INT, v STRING", "type", "hive"])
    dispatch(spark, ["load", text, "table", f"{db}.t", "type", "hive"])
    assert dispatch(spark, ["table", f"{db}.t", "column", "k", "type", "sum"]).first()[0] == 6
    assert dispatch(spark, ["table", f"{db}.t", "column", "k", "type", "median"]).first()[0] == 2.0
    got = dispatch(spark, ["select", "k, upper(v) AS v WHERE v IS NOT NULL ORDER BY k", "from", f"{db}.t", "type", "hive"])
    assert [tuple(r) for r in got.collect()] == [(1, "A"), (2, "B")]
    dispatch(spark, ["create", f"{db}.u", "from", "k INT, w STRING", "type", "hive"])
    spark.sql(f"INSERT INTO {db}.u VALUES (2, 'x'), (4, 'y')")
    assert dispatch(spark, ["join", f"{db}.t", f"{db}.u"]).count() == 6
    assert dispatch(spark, ["join", f"{db}.t", f"{db}.u", "exp", "t.k = u.k", "type", "left"]).count() == 3


def test_file_verbs(spark):
    folder = tempfile.mkdtemp(prefix="trxlens-cli-")
    csv_path, json_path = os.path.join(folder, "t.csv"), os.path.join(folder, "t.json")
    # Files made up for this test: a header-first CSV with an empty cell, and nested JSON records.
    with open(csv_path, "w") as handle:
        handle.write("city,zone,rate\nOslo,,7\nLima,B,9")
    with open(json_path, "w") as handle:
        handle.write('{"crew":[{"name":"Ida","role":"pilot"},{"name":"Tariq","role":"cook"}]}\n')
    rows = dispatch(spark, ["select", "rate,city", "from", csv_path, "type", "csv"]).collect()
    assert [tuple(r) for r in rows] == [("Oslo", "7"), ("Lima", "9")]
    assert dispatch(spark, ["select", "*", "from", csv_path, "type", "csv"]).collect()[0] == ("Oslo", "", "7")
    names = dispatch(spark, ["select", "crew.name", "from", json_path, "type", "json"]).first()[0]
    assert names == ["Ida", "Tariq"]
    db = "cli_" + os.path.basename(folder).replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{folder}/db'")
    dispatch(spark, ["create", f"{db}.j", "from", "crew ARRAY<STRUCT<name: STRING>>", "type", "json"])
    dispatch(spark, ["create", f"{db}.c", "from", "city STRING, zone STRING, rate STRING", "type", "csv"])
    assert dispatch(spark, ["load", json_path, "table", f"{db}.j", "type", "json"]).count() == 1
    assert dispatch(spark, ["load", csv_path, "table", f"{db}.c", "type", "csv"]).count() == 3
