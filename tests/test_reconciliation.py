"""Ledger exports against the transfers table."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkeda.plans import ledger
from sparkeda.sources import tables
from sparkeda.sources.ledger import HEADER, classify_lines, parsed_rows
from sparkeda.sources.workspace import run_dir


def expected(records, transfers):
    """(step, sender, recipient) -> counts, amounts and status, group by group."""
    transfers = transfers.drop_duplicates("txn_id")
    transfers = transfers[transfers.step.between(records.step.min(), records.step.max())]
    groups = {}
    for side, rows in enumerate((records, transfers)):
        for step, sender, recipient, amount in zip(rows.step, rows.nameOrig, rows.nameDest, rows.amount):
            names = [None if pd.isna(n) or not n.strip(" ") else n.strip(" ") for n in (sender, recipient)]
            counts = groups.setdefault((None if pd.isna(step) else int(step), *names), [[0, []], [0, []]])[side]
            counts[0] += 1
            counts[1] += [] if pd.isna(amount) else [amount]
    out = {}
    for key, ((n, a), (m, b)) in groups.items():
        x, y = (round(sum(v), 4) if v else None for v in (a, b))
        differs = (x is None) != (y is None) or (x is not None and abs(x - y) > 1)
        status = "missing_in_ledger" if not n else "missing_in_transfers" if not m else "count_differs" if n != m else "amount_differs" if differs else None
        if status:
            out[key] = (n, m, x, y, status)
    return out


def listed(frame):
    return {(r.step, r.nameOrig, r.nameDest): (r.ledger_records, r.transfer_records, *(None if v is None else round(v, 4) for v in (r.ledger_amount, r.transfer_amount)), r.status) for r in frame.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_grouping_in_memory(spark, data_root, scale):
    lines = tables.read_table(spark, f"{data_root}/{scale}", "ledger_exports")
    transfers = tables.transfers(spark, f"{data_root}/{scale}")
    want = expected(parsed_rows(classify_lines(lines)).toPandas(), transfers.toPandas())
    assert listed(ledger.ledger_reconciliation(spark, f"{data_root}/{scale}")) == want
    assert len({v[-1] for v in want.values()}) >= 3 or scale == "odd"
    out = run_dir(spark, "test-reconciliation")
    assert listed(ledger.run_reconciliation(lines.orderBy(F.hash("line")), transfers, out)) == want
    counts = {r.status: r.groups for r in spark.read.parquet(f"{out}/status_counts").collect()}
    assert counts.pop("agrees") > 0 and sum(counts.values()) == len(want)
    assert spark.read.parquet(f"{out}/quarantine").where("reason is null").count() == 0


def test_each_status(spark):
    # Ledger lines and transfers made up for the test.
    rows = ["5,DEBIT,10,A,0,0,B,0,0,0,0", "5,DEBIT,,A,0,0,N,0,0,0,0", "6,DEBIT,7, A ,0,0,,0,0,0,0", "7,DEBIT,1,X,0,0,B,0,0,0,0", "7,DEBIT,1,T,0,0,B,0,0,0,0", "7,DEBIT,1,T,0,0,B,0,0,0,0", "8,bad"]
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate([HEADER, *rows], 1)], "file_name string, line_no long, line string")
    made = [(1, 5, "A", "B", 11.5), (2, 5, "A", "N", 3.0), (3, 6, "A", None, 7.5), (4, 7, "T", "B", 2.0), (4, 7, "T", "B", 2.0), (5, 6, "only", "here", float("nan")), (6, 8, "late", "B", 1.0)]
    transfers = spark.createDataFrame(made, "txn_id long, step long, nameOrig string, nameDest string, amount double")
    found = listed(ledger.run_reconciliation(lines, transfers, run_dir(spark, "test-reconciliation")))
    assert found == {
        (5, "A", "B"): (1, 1, 10.0, 11.5, "amount_differs"), (5, "A", "N"): (1, 1, None, 3.0, "amount_differs"), (7, "X", "B"): (1, 0, 1.0, None, "missing_in_transfers"),
        (7, "T", "B"): (2, 1, 2.0, 2.0, "count_differs"), (6, "only", "here"): (0, 1, None, None, "missing_in_ledger"),
    }
