"""Fraud rules, money trails, history features and species against plain versions."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from sparkeda.operators.discriminant import classify
from sparkeda.operators.rules import telling_rules
from sparkeda.operators.trails import reached_accounts
from sparkeda.plans import fraud
from sparkeda.sources.tables import MONEY_COLUMNS

SCALES = ["sf0.01", "odd"]


def cleaned(data_root, scale):
    rows = pd.read_parquet(f"{data_root}/{scale}/transfers.parquet").drop_duplicates()
    return rows[(rows[MONEY_COLUMNS] >= 0).all(axis=1)].reset_index(drop=True)


@pytest.mark.parametrize("scale", SCALES)
def test_fraud_rules(spark, data_root, scale):
    t = cleaned(data_root, scale)
    a = pd.DataFrame({
        "type": t.type.str.strip(" ").str.upper(), "hour": (t.step - 1) % 24, "amount_digits": [len(str(int(x))) for x in t.amount],
        "emptied": (t.oldbalanceOrg > 0) & (t.newbalanceOrig == 0), "recipient_empty": (t.oldbalanceDest == 0) & (t.newbalanceDest == 0),
        "mismatch": (t.oldbalanceOrg - t.newbalanceOrig - t.amount).abs() > 1,
    })
    found = {(): (len(t), int(t.isFraud.sum()))}
    for size in (1, 2, 3):
        for names in combinations(a.columns, size):
            for values, g in t.isFraud.groupby([a[n] for n in names]):
                found[tuple(zip(names, values if isinstance(values, tuple) else (values,)))] = (len(g), int(g.sum()))
    frauds, want = found[()][1], {}
    for rule, (n, hits) in found.items():
        if rule and frauds and 100 * hits >= 5 * frauds:
            wider = [found[w] for size in range(len(rule)) for w in combinations(rule, size)]
            if all(hits * m > h * n for m, h in wider):
                want[rule] = (n, hits, 100 * hits / n, 100 * hits / frauds)
    rows = fraud.fraud_rule_discovery(spark, f"{data_root}/{scale}").collect()
    got = {tuple((c, r[c]) for c in a.columns if r[c] is not None): (r.records, r.frauds, r.precision, r.recall) for r in rows}
    assert got.keys() == want.keys() and len(rows) == len(want)
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_rules_without_marked_rows(spark):
    rows = spark.createDataFrame([("a", False), (None, False)], "kind string, bad boolean")
    assert telling_rules(rows, ["kind"], "bad").count() == 0
    assert telling_rules(rows.limit(0), ["kind"], "bad").count() == 0


def trails(payments):
    """Shortest and earliest trails, one payment at a time in their order."""
    earliest, hops = {}, {}
    for step, txn, source, target, starts in sorted(payments):
        found = [1] if starts else []
        if source in hops:
            found.append(hops[source] + 1)
        if found:
            hops[target] = min(found + [hops.get(target, 10**9)])
            earliest.setdefault(target, (step, txn))
    return {a: (hops[a], *earliest[a]) for a in hops}


@pytest.mark.parametrize("scale", SCALES)
def test_money_trails(spark, data_root, scale):
    t = cleaned(data_root, scale)
    t = t[t.nameDest.notna() & (t.type.str.strip(" ").str.upper() != "CASH_IN")]
    want = trails(zip(t.step, t.txn_id, t.nameOrig, t.nameDest, t.isFraud == 1))
    rows = fraud.stolen_money_trail(spark, f"{data_root}/{scale}").collect()
    assert {r.account: (r.hops, r.first_step, r.first_txn_id) for r in rows} == want and len(rows) == len(want)


def test_trails_that_return(spark):
    # Payments made up for the test, among few accounts, so that trails cross and return.
    rng = np.random.default_rng(3)
    drawn = zip(*[rng.integers(*limits, 200).tolist() for limits in ((1, 90), (0, 60), (0, 60))])
    rows = [(step, i, f"a{source}", f"a{target}", step < 5) for i, (step, source, target) in enumerate(drawn)]
    frame = spark.createDataFrame(rows, "step long, txn_id long, source string, target string, bad boolean")
    found = {r.account: (r.hops, r.first_step, r.first_txn_id) for r in reached_accounts(frame, "bad").collect()}
    assert found == trails(rows) and max(h for h, *_ in found.values()) > 3
    assert reached_accounts(frame.where("not bad"), "bad").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_history_features(spark, data_root, scale):
    t = cleaned(data_root, scale)
    found = fraud.transfer_history_features(spark, f"{data_root}/{scale}").toPandas().set_index("txn_id")
    assert len(found) == len(t) and found.index.is_unique
    sent, received = dict(list(t.groupby("nameOrig"))), dict(list(t.groupby("nameDest")))
    busy = t[t.nameDest.isin(t.nameDest.value_counts().index[:3])].tail(150)
    repeated = t[t.duplicated(["nameOrig", "nameDest"], keep=False)].tail(150)
    for r in pd.concat([busy, repeated, t[t.nameDest.isna()], t.tail(300)]).itertuples():
        mine = sent[r.nameOrig]
        mine = mine[mine.step < r.step]
        last = mine[mine.step >= r.step - 24]
        mean = mine.amount.mean() if len(mine) else 0
        want = [len(last), last.amount.sum()]
        if r.nameDest is None:
            want += [None] * 3
        else:
            theirs = received[r.nameDest]
            theirs = theirs[(theirs.step < r.step) & (theirs.step >= r.step - 24)]
            want += [len(theirs), theirs.amount.sum(), theirs.nameOrig.nunique()]
        want += [r.step - mine.step.max() if len(mine) else None, r.amount / mean if mean else None]
        want += [None if r.nameDest is None else not (mine.nameDest == r.nameDest).any()]
        row = found.loc[r.txn_id].tolist()[2:]
        assert all((w is None and pd.isna(g)) or (w is not None and g == pytest.approx(w)) for g, w in zip(row, want)), (r, row, want)


def test_classes_without_a_covariance(spark):
    # Measurements made up for the test; the second is twice the first.
    rows = spark.createDataFrame([(float(i), 2.0 * i, "ab"[i % 2]) for i in range(9)], "x double, y double, kind string")
    for learning in (rows, rows.limit(2), rows.limit(0)):
        assert {(r.predicted, r.probability) for r in classify(rows, learning, ["x", "y"], "kind").collect()} == {(None, None)}
    found = classify(rows.selectExpr("x", "kind"), rows, ["x"], "kind")
    rescaled = classify(rows.selectExpr("x * 1e6 as x", "kind"), rows.selectExpr("x * 1e6 as x", "kind"), ["x"], "kind")
    assert np.allclose([r.probability for r in found.collect()], [r.probability for r in rescaled.collect()])
