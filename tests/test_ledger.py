"""The CSV line parser against a plain-Python reading of the same rules."""

import csv
import re

import pytest

from sparkeda.sources.ledger import HEADER, LEDGER_FIELDS, classify_lines

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
WHOLE = {"step": (-(2**63), 2**63 - 1), "isFraud": (-128, 127), "isFlaggedFraud": (-128, 127)}


def expected(line_no, line):
    if line_no == 1 and line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    if line.strip(" ") == "" or line == HEADER:
        return "skipped", None
    fields = next(csv.reader([line], skipinitialspace=False))
    fields = [f.strip(" ") for f in fields]
    if len(fields) != 11:
        return "bad", None
    out = {}
    for name, f in zip(LEDGER_FIELDS, fields):
        if name in ("type", "nameOrig", "nameDest"):
            out[name] = f or None
            continue
        if f == "":
            out[name] = None
            continue
        if not NUMBER.match(f):
            return "bad", None
        v = float(f)
        if name in WHOLE:
            lo, hi = WHOLE[name]
            if v != int(v) or not lo <= int(v) <= hi:
                return "bad", None
            v = int(v)
        out[name] = v
    return "valid", out


def test_made_up_lines(spark):
    # Invented lines covering each rule; not real export data.
    lines = [
        (1, "﻿" + HEADER),
        (2, '3,"PAYMENT",12.5,C1,0.00,0.0,M2,0,0,0,0\r'),
        (3, "4, CASH_IN ,1.2e+03,C1,,5,C2,1,2,0,0"),
        (4, '5,TRANSFER,"12,345.00",C1,1,1,C2,1,1,0,0'),
        (5, "6,TRANSFER,N/A,C1,1,1,C2,1,1,0,0"),
        (6, "7,TRANSFER,1,C1,1,1,C2,1,1,0"),
        (7, "8,TRANSFER,1,C1,1,1,C2,1,1,0,0,"),
        (8, ""),
        (9, HEADER),
        (10, '9,DEBIT,2,"C1, ""quoted"" sender",1,1,M2,0,0,0,0'),
        (11, "10.5,DEBIT,2,C1,1,1,M2,0,0,0,0"),
        (12, "11,DEBIT,2,C1,1,1,M2,0,0,300,0"),
        (13, "12,DEBIT,1.2.3,C1,1,1,M2,0,0,0,0"),
    ]
    df = spark.createDataFrame([("f.csv", n, t) for n, t in lines], "file_name string, line_no bigint, line string")
    got = {r["line_no"]: r for r in classify_lines(df).collect()}
    for n, t in lines:
        status, row = expected(n, t)
        assert got[n]["status"] == status, (n, t, got[n]["reason"])
        if row:
            for k, v in row.items():
                assert got[n][k] == v, (n, k, got[n][k], v)
    assert got[10]["nameOrig"] == 'C1, "quoted" sender'


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_whole_table_matches_python(spark, data_root, scale):
    df = spark.read.parquet(f"{data_root}/{scale}/ledger_lines.parquet")
    got = {(r["file_name"], r["line_no"]): r for r in classify_lines(df).collect()}
    for r in df.collect():
        status, row = expected(r["line_no"], r["line"])
        g = got[(r["file_name"], r["line_no"])]
        assert g["status"] == status, (r["line"], g["reason"])
        if row:
            assert all(g[k] == v for k, v in row.items()), r["line"]


def test_quotes_empty_first_field_and_large_numbers(spark):
    # Lines made up for the test.
    tail = "1.5,C1,2,3,M1,0,0,0,0"
    lines = [
        f",PAYMENT,{tail}", f'1,"PAY"MENT,{tail}', f'2,PAY"M,E"NT,{tail}', f'3,"PAYMENT,{tail}', f"9007199254740993,PAYMENT,{tail}", f'4,"A ""B""",{tail}',
    ]
    found = classify_lines(spark.createDataFrame([("f", i + 2, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string"))
    rows = {r.line_no - 2: r for r in found.collect()}
    assert [rows[i].status for i in range(6)] == ["valid", "valid", "valid", "bad", "valid", "valid"]
    assert rows[0].step is None and rows[0].type == "PAYMENT" and rows[1].type == "PAYMENT" and rows[2].type == "PAYM,ENT"
    assert rows[3].reason == "a quote is not closed" and rows[4].step == 9007199254740993 and rows[5].type == 'A "B"'
