"""Jobs without reference SQL, checked against pandas/NumPy over whole tables."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkeda.plans import passengers, transfers

SCALES = ["sf0.01", "odd"]


def raw(spark, d, name):
    return spark.read.parquet(f"{d}/{name}.parquet").toPandas()


@pytest.mark.parametrize("scale", SCALES)
def test_fraud_rate_by_amount_decile(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    t = raw(spark, d, "transfers")
    t = t[t["amount"].notna()]
    cuts = np.quantile(t["amount"], [i / 10 for i in range(1, 10)])
    t = t.assign(decile=1 + (t["amount"].to_numpy()[:, None] > cuts[None, :]).sum(axis=1))
    want = t.groupby("decile").agg(rows=("amount", "size"), frauds=("isFraud", "sum"), lo=("amount", "min"), hi=("amount", "max"))
    got = transfers.fraud_rate_by_amount_decile(spark, d).toPandas().set_index("decile").sort_index()
    assert got["rows"].tolist() == want["rows"].tolist()
    assert got["frauds"].tolist() == want["frauds"].tolist()
    assert np.allclose(got["lo"], want["lo"]) and np.allclose(got["hi"], want["hi"])


@pytest.mark.parametrize("scale", SCALES)
def test_type_spelling_variants(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    t = raw(spark, d, "transfers")["type"].dropna()
    bad = t[t != t.str.strip(" ").str.upper()]
    want = sorted((v.strip(" ").upper(), v, n) for v, n in bad.value_counts().items())
    got = sorted(tuple(r) for r in transfers.type_spelling_variants(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_recipient_concentration(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    t = raw(spark, d, "transfers")
    counts = t["nameDest"].value_counts()
    share = counts * 100.0 / len(t)
    want = set(share[share >= 1.0].index)
    got = transfers.recipient_concentration(spark, d).toPandas()
    assert set(got["nameDest"]) == want
    for _, r in got.iterrows():
        assert math.isclose(r["row_share"], share[r["nameDest"]])


@pytest.mark.parametrize("scale", SCALES)
def test_transfer_null_map(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    t = raw(spark, d, "transfers")
    lo, hi = t["txn_id"].min(), t["txn_id"].max()
    edges = np.linspace(lo, hi, 101)
    b = np.clip(np.searchsorted(edges, t["txn_id"], side="right") - 1, 0, 99)
    got = transfers.transfer_null_map(spark, d).toPandas()
    assert got["bucket"].nunique() == len(np.unique(b))
    g = got[got["column"] == "amount"].set_index("bucket").sort_index()
    frame = pd.DataFrame({"b": b, "miss": t["amount"].isna()})
    want = frame.groupby("b").agg(rows=("miss", "size"), share=("miss", "mean"))
    assert g["rows"].tolist() == want["rows"].tolist()
    assert np.allclose(g["null_share"], want["share"])


def test_describe_all(spark, data_root):
    d = f"{data_root}/sf0.01"
    c = passengers.clean_passengers(spark.read.parquet(f"{d}/passengers.parquet")).toPandas()
    got = passengers.passenger_describe_all(spark, d).toPandas().set_index("column")
    for col in ["age", "fare", "family_size"]:
        x = c[col].dropna().astype(float)
        r = got.loc[col]
        assert r["count"] == len(x)
        assert np.allclose([r["mean"], r["std"], r["q25"], r["q50"], r["q75"]], [x.mean(), x.std(), *np.quantile(x, [0.25, 0.5, 0.75])])
    for col in ["sex", "embarked", "age_group", "alone"]:
        s = c[col].dropna().astype(str).str.lower() if col == "alone" else c[col].dropna()
        vc = s.value_counts()
        top = sorted(vc[vc == vc.max()].index)[0]
        r = got.loc[col]
        assert (r["count"], r["unique"], r["top"], r["freq"]) == (len(s), len(vc), top, vc.max())


def test_approx_quartiles_rank_error(spark, data_root):
    d = f"{data_root}/sf0.1"
    t = raw(spark, d, "transfers")
    got = transfers.approx_money_quartiles(spark, d).toPandas()
    for _, r in got.iterrows():
        x = np.sort(t[r["column"]].dropna().to_numpy())
        x = x[~np.isnan(x)]
        n = len(x)
        assert r["value"] in set(x)
        lo = np.searchsorted(x, r["value"], side="left")
        hi = np.searchsorted(x, r["value"], side="right")
        target = r["p"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_cardinality_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.1"
    t = raw(spark, d, "transfers")
    for r in transfers.approx_id_cardinality(spark, d).collect():
        exact = t[r["column"]].nunique()
        assert abs(r["distinct_estimate"] - exact) <= 0.05 * exact


def test_log_histograms(spark, data_root):
    d = f"{data_root}/odd"
    a = raw(spark, d, "transfers")["amount"].dropna().to_numpy()
    got = transfers.amount_log_histograms(spark, d).toPandas()
    for stage, x in [("before", a), ("after", np.log1p(a[a > -1]))]:
        counts, _ = np.histogram(x, 50)
        assert got[got.stage == stage].sort_values("bin")["count"].tolist() == counts.tolist()


def test_histograms_of_cleaned_passengers(spark, data_root):
    d = f"{data_root}/sf0.01"
    c = passengers.clean_passengers(spark.read.parquet(f"{d}/passengers.parquet")).toPandas()
    got = passengers.age_histogram_by_survival(spark, d).toPandas()
    for s, g in c.groupby("survived"):
        counts, _ = np.histogram(g["age"].dropna(), 25)
        mine = got[got.survived == s].sort_values("bin")
        assert mine["count"].tolist() == counts.tolist()
        assert np.allclose(mine["mean_age"], g["age"].mean())
    cmp_ = passengers.fare_histogram_compare(spark, d).toPandas()
    for stage, col in [("before", "fare"), ("after", "fare_capped")]:
        counts, _ = np.histogram(c[col].dropna(), 40)
        assert cmp_[cmp_.stage == stage].sort_values("bin")["count"].tolist() == counts.tolist()


def test_transfer_sample_size(spark, data_root):
    df = transfers.transfer_sample(spark, f"{data_root}/sf0.1")
    assert df.count() == 100_000


def test_sender_balance_chain_small_rows(spark, tmp_path):
    # Made-up transfers: a hot sender with many rows, a tie on step, a copied
    # row, a NaN balance, a gap inside the tolerance and a one-transfer sender.
    rng = np.random.default_rng(7)
    recs = [
        (1, 1, "A", 100.0, 50.0), (2, 2, "A", 50.0, 20.0), (3, 2, "A", 25.0, 0.0), (3, 2, "A", 25.0, 0.0),
        (4, 5, "B", 10.0, 5.0),
        (5, 1, "C", 9.0, float("nan")), (6, 2, "C", 8.0, 7.0), (7, 3, "C", 7.5, 1.0),
    ]
    bal = 1000.0
    for i in range(60):
        old = bal if rng.random() < 0.7 else bal + float(rng.integers(2, 50))
        bal = max(old - float(rng.integers(0, 30)), 0.0)
        recs.append((100 + i, int(rng.integers(0, 20)), "H", old, bal))
    pdf = pd.DataFrame(recs, columns=["txn_id", "step", "nameOrig", "oldbalanceOrg", "newbalanceOrig"])
    (
        spark.createDataFrame(pdf)
        .withColumn("type", F.lit("PAYMENT"))
        .withColumn("amount", F.lit(1.0))
        .write.parquet(str(tmp_path / "transfers.parquet"))
    )

    want = []
    uniq = pdf.drop_duplicates("txn_id").sort_values(["nameOrig", "step", "txn_id"])
    for _, g in uniq.groupby("nameOrig"):
        rows_ = list(g.itertuples(index=False))
        for prev, cur in zip(rows_, rows_[1:]):
            gap = cur.oldbalanceOrg - prev.newbalanceOrig
            if not math.isnan(gap) and abs(gap) > 1.0:
                want.append((cur.nameOrig, cur.txn_id, prev.txn_id, gap))
    got = [
        (r["nameOrig"], r["txn_id"], r["prev_txn_id"], r["gap"])
        for r in transfers.sender_balance_chain(spark, str(tmp_path)).collect()
    ]
    assert sorted(got) == sorted(want)
    assert ("A", 3, 2, 5.0) in got
    assert not [g for g in got if g[0] in ("B", "C")]


MONEY = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]


def log1p(x):
    return np.log1p(x.where(x > -1))


@pytest.mark.parametrize("scale", SCALES)
def test_transfer_log_features(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    t = raw(spark, d, "transfers")
    got = transfers.transfer_log_features(spark, d).toPandas()
    assert list(got.columns) == ["txn_id", *MONEY, *[f"{c}_log1p" for c in MONEY]] and len(got) == len(t)
    want = t[["txn_id", *MONEY]].assign(**{f"{c}_log1p": log1p(t[c]) if t[c].skew() > 2 else np.nan for c in MONEY})
    order = ["txn_id", *MONEY]
    a, b = (f.sort_values(order).to_numpy(float) for f in (got, want))
    assert np.allclose(a, b, equal_nan=True) and np.isfinite(b[:, 6:]).any()


@pytest.mark.parametrize("scale", SCALES)
def test_log_transform_effect(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    t = raw(spark, d, "transfers")
    got = transfers.log_transform_effect(spark, d).toPandas().set_index("column")
    columns = ["step", *MONEY, "isFraud", "isFlaggedFraud"]
    want = {c: (t[c].astype(float), log1p(t[c].astype(float))) for c in columns if t[c].astype(float).skew() > 2}
    assert set(got.index) == set(want) and want
    for c, (before, after) in want.items():
        numbers = [f(x) for x in (before, after) for f in (pd.Series.mean, pd.Series.median, pd.Series.skew)]
        assert np.allclose(got.loc[c].iloc[:6].astype(float), numbers)
        assert got.loc[c, "improved"] == (abs(numbers[5]) < abs(numbers[2])) or np.isclose(abs(numbers[5]), abs(numbers[2]))


@pytest.mark.parametrize("scale", SCALES)
def test_passenger_null_map(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    p = raw(spark, d, "passengers")
    edges = np.linspace(p.passenger_id.min(), p.passenger_id.max(), 101)
    bucket = np.clip(np.searchsorted(edges, p.passenger_id, side="right") - 1, 0, 99)
    want = p.drop(columns="passenger_id").isna().groupby(bucket).agg(["size", "mean"])
    got = passengers.passenger_null_map(spark, d).toPandas()
    assert len(got) == len(want) * 15
    for r in got.itertuples():
        assert r.rows == want.loc[r.bucket, (r.column, "size")] and np.isclose(r.null_share, want.loc[r.bucket, (r.column, "mean")])
