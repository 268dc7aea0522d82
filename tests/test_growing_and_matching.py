"""Column dependencies, growing profiles and matched transfers against plain versions."""

import os
import random
import tempfile
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from sparkeda.operators.matching import close_pairs, latest_before
from sparkeda.plans import passengers


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_redundant_columns(spark, data_root, scale):
    rows = spark.read.parquet(f"{data_root}/{scale}/passengers.parquet").toPandas().drop(columns="passenger_id")
    codes = {c: pd.factorize(rows[c], use_na_sentinel=False)[0] for c in rows}
    distinct = lambda held: len(set(zip(*[codes[c] for c in held]))) if held else 1
    want = set()
    for column in rows:
        for size in range(3):
            for held in combinations([c for c in rows if c != column], size):
                smaller = {h for c, h, _ in want if c == column}
                if not any(set(h) <= set(held) for h in smaller) and distinct(held) == distinct([*held, column]):
                    want.add((column, held, distinct(held)))
    found = passengers.redundant_columns(spark, f"{data_root}/{scale}").collect()
    assert {(r.column, tuple(c for c in (r.first, r.second) if c), r.combinations) for r in found} == want and len(found) == len(want)
    assert ("alive", ("survived",), 2) in want


def test_latest_before_in_a_large_group(spark):
    # Events made up for the test; one account has most of them and spans several ranges.
    rng = random.Random(8)
    rows = [(rng.choice(["hot"] * 9 + ["a", "b"]), i, rng.choice([None] * 30 + [i])) for i in range(3000)]
    want, last = {}, {}
    for account, i, value in rows:
        want[i] = last.get(account)
        last[account] = value if value is not None else last.get(account)
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "account string, i long, value long").repartition(8)
    found = latest_before(frame, "account", ["i"], "value", "latest").collect()
    assert {r.i: r.latest for r in found} == want and len(found) == len(rows)


def test_close_pairs_of_a_frequent_sender(spark):
    # Payments made up for the test, amounts close to each other and some of them 0.
    rng = random.Random(9)
    rows = [(i, rng.choice(["s", "s", "t", None]), rng.randrange(120), rng.choice([0.0, 0.004, 100.0, 99.0, 101.0, round(rng.uniform(90, 110), 2)])) for i in range(400)]
    found = close_pairs(spark.createDataFrame(rows, "id long, who string, step long, amount double"), ["who"], "step", "id", "amount", 24, 0.01)
    want = {
        (a[0], b[0]) for a in rows for b in rows
        if a[1] and a[1] == b[1] and (a[2], a[0]) < (b[2], b[0]) and b[2] - a[2] <= 24 and abs(a[3] - b[3]) <= 0.01 * max(a[3], b[3])
    }
    found = [(r.first.id, r.second.id) for r in found.collect()]
    assert set(found) == want and len(found) == len(want)
