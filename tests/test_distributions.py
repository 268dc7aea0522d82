"""Histograms, densities and kernel curves against NumPy computed by hand."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkeda.operators import distributions
from sparkeda.plans import passengers, transfers


def values(df, col):
    return np.array([r[0] for r in df.select(col).collect() if r[0] is not None and not math.isnan(r[0])])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_money_histograms_match_numpy(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    out = transfers.money_histograms(spark, d).toPandas()
    raw = spark.read.parquet(f"{d}/transfers.parquet")
    for col in ["amount", "newbalanceDest"]:
        x = values(raw, col)
        counts, edges = np.histogram(x, bins=50)
        got = out[out["column"] == col].sort_values("bin")
        assert got["count"].tolist() == counts.tolist()
        assert np.allclose(got["lo"].to_numpy(), edges[:-1]) and np.allclose(got["hi"].to_numpy(), edges[1:])


def test_density_areas_are_one(spark, data_root):
    out = transfers.amount_density_by_fraud(spark, f"{data_root}/sf0.01").toPandas()
    for _, g in out.groupby("isFraud"):
        assert abs(((g["hi"] - g["lo"]) * g["density"]).sum() - 1.0) < 1e-9


def _kde(x, grid, h):
    z = (grid[:, None] - x[None, :]) / h
    return np.exp(-0.5 * z * z).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))


def test_kde_matches_brute_force(spark, data_root):
    d = f"{data_root}/sf0.01"
    out = transfers.amount_kde(spark, d).toPandas().sort_values("point")
    x = values(spark.read.parquet(f"{d}/transfers.parquet"), "amount")
    h = x.std(ddof=1) * len(x) ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 200)
    assert np.allclose(out["x"].to_numpy(), grid)
    assert np.allclose(out["density"].to_numpy(), _kde(x, grid, h), rtol=1e-9, atol=1e-300)


def test_binned_kde_within_one_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    approx = transfers.approx_amount_kde(spark, d).toPandas().sort_values("point")
    raw = spark.read.parquet(f"{d}/transfers.parquet")
    a = values(raw, "amount")
    x = np.log1p(a[a > -1])
    h = x.std(ddof=1) * len(x) ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 200)
    exact = _kde(x, grid, h)
    assert np.allclose(approx["x"].to_numpy(), grid)
    assert np.max(np.abs(approx["density"].to_numpy() - exact)) <= 0.01 * exact.max()


def test_box_stats_whiskers(spark):
    long = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 5, 100]] + [("b", None)], "g string, x double")
    r = distributions.box_stats(long, ["g"]).where(F.col("g") == "a").first()
    q1, q3 = np.percentile([1, 2, 3, 4, 5, 100], [25, 75])
    assert (r["q1"], r["q3"]) == (q1, q3)
    assert r["whisker_low"] == 1 and r["whisker_high"] == 5 and r["outliers"] == 1


def test_age_histogram_counts(spark, data_root):
    d = f"{data_root}/sf0.01"
    out = passengers.age_histogram(spark, d).toPandas().sort_values("bin")
    x = values(spark.read.parquet(f"{d}/passengers.parquet"), "age")
    counts, _ = np.histogram(x, bins=30)
    assert out["count"].tolist() == counts.tolist()
    assert np.allclose(out["median"], np.median(x)) and np.allclose(out["mean"], x.mean())


def test_kde_of_two_far_groups_keeps_its_tails(spark):
    # Values made up for the test: repeated, skewed, and one group of equal values.
    rng = np.random.default_rng(5)
    groups = {"a": np.round(np.exp(rng.normal(3, 2, 3000)), 1), "b": rng.normal(1e6, 3, 400), "c": np.full(9, 2.0)}
    frame = spark.createDataFrame([(g, float(v)) for g, x in groups.items() for v in x] + [("a", None)], "g string, x double")
    out = distributions.kde(frame, ["g"], points=100, pad=2.0).toPandas()
    assert set(out.g) == {"a", "b"}
    for name, got in out.sort_values("point").groupby("g"):
        x = groups[name]
        want = _kde(x, got["x"].to_numpy(), x.std(ddof=1) * len(x) ** -0.2)
        assert np.allclose(got["density"], want, rtol=1e-8, atol=1e-300)
