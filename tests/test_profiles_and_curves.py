"""Profiles, density curves and samples, checked against pandas and NumPy."""

import numpy as np
import pytest

from sparkeda.operators.rows import sample_n
from sparkeda.plans import passengers, profiles, transfers
from sparkeda.plans.transfers import run_transfer_audit
from sparkeda.sources.workspace import run_dir

SCALES = ["sf0.001", "odd"]


def curve(values, grid):
    h = values.std(ddof=1) * len(values) ** -0.2
    return np.exp(-0.5 * ((grid[:, None] - values[None, :]) / h) ** 2).sum(axis=1) / (len(values) * h * np.sqrt(2 * np.pi))


@pytest.mark.parametrize("scale", SCALES)
def test_table_profile(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    got = profiles.table_profile(spark, d).toPandas().set_index(["table", "column"])
    for table in ["transfers", "passengers", "flower_samples", "orders"]:
        frame = spark.read.parquet(f"{d}/{table}.parquet")
        raw = frame.toPandas()
        assert got.loc[table].sort_values("position").index.tolist() == frame.columns
        for field in frame.schema:
            row, values = got.loc[(table, field.name)], raw[field.name]
            assert row["rows"] == len(raw) and row["nulls"] == values.isna().sum()
            assert row["kind"] == profiles.kind_of(field)
            if row["kind"] == "numeric":
                x = values.dropna().astype(float)
                assert np.allclose([row["mean"], row["q50"], row["max"]], [x.mean(), x.median(), x.max()], atol=0.006)
            if row["kind"] == "categorical":
                counts = values.dropna().map(lambda v: str(v).lower() if isinstance(v, bool) else v).value_counts()
                top = min(counts[counts == counts.max()].index, key=lambda v: v.encode())
                assert (row["distinct"], row["top"], row["freq"]) == (len(counts), top, counts.max())


def test_profile_of_columns_without_values(spark):
    df = spark.createDataFrame([(None, None, None)], "a double, b string, c date")
    a, b, c = profiles.profile_table(df, "t").orderBy("position").collect()
    assert (a["kind"], a["nulls"], a["mean"], a["distinct"]) == ("numeric", 1, None, None)
    assert (b["kind"], b["distinct"], b["top"], b["freq"]) == ("categorical", 0, None, 0)
    assert (c["kind"], c["nulls"], c["freq"]) == ("other", 1, None)


@pytest.mark.parametrize("scale", SCALES)
def test_density_curves(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    raw = spark.read.parquet(f"{d}/transfers.parquet").toPandas()
    balances = transfers.balance_density_curves(spark, d).toPandas()
    for name, got in balances.groupby("column"):
        got, values = got.sort_values("point"), raw[name].dropna().to_numpy(float)
        grid = np.linspace(values.min(), values.max(), 200)
        assert np.allclose(got["x"], grid) and np.allclose(got["density"], curve(values, grid), rtol=1e-6, atol=1e-15)
        assert np.allclose(got["scaled"], got["density"] * len(values) * (values.max() - values.min()) / 50)
    amounts = raw.dropna(subset=["amount"])
    for job, change in [(transfers.raw_amount_density_by_fraud, lambda x: x), (transfers.amount_kde_by_fraud, np.log1p)]:
        found = job(spark, d).toPandas()
        kept = amounts[amounts["amount"] > -1] if change is np.log1p else amounts
        grid = np.linspace(change(kept["amount"].min()), change(kept["amount"].max()), 200)
        for fraud, rows in kept.groupby("isFraud"):
            got = found[found["isFraud"] == fraud]
            if "layer" in got:
                bars = got[got["layer"] == "histogram"].sort_values("point")
                count, edges = np.histogram(rows["amount"], 50, (grid[0], grid[-1]))
                assert len(bars) == 50 and np.isclose((bars["density"] * np.diff(edges)).sum(), 1)
                got = got[got["layer"] == "curve"]
            if len(rows) > 1:
                assert np.allclose(got.sort_values("point")["density"], curve(change(rows["amount"].to_numpy()), grid), rtol=1e-6, atol=1e-15)


@pytest.mark.parametrize("scale", SCALES)
def test_capped_fare_histogram_by_survival(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    cleaned = passengers.passenger_cleaning(spark, d).toPandas()
    found = passengers.capped_fare_histogram_by_survival(spark, d).toPandas()
    for survived, rows in cleaned.groupby("survived"):
        got = found[found["survived"] == survived].sort_values("bin")
        assert len(got) == 25 and got["count"].sum() == rows["fare_capped"].notna().sum()
        assert np.isclose(got["lo"].min(), rows["fare_capped"].min()) and np.isclose(got["hi"].max(), rows["fare_capped"].max())


def test_copies_are_drawn_independently(spark):
    # Ten copies each of 400 rows; nulls move between columns without making rows equal.
    df = spark.range(4000).selectExpr("if(id % 2 = 0, id % 400, null) a", "if(id % 2 = 1, id % 400 - 1, null) b").repartition(3)
    counts = [r["count"] for r in sample_n(df, 1000, 1).groupBy("a", "b").count().collect()]
    assert sum(counts) == 1000 and max(counts) <= 10
    assert len(counts) > 350 and len(set(counts)) > 3


def test_audit_writes_a_density_for_each_money_column(spark, data_root):
    out = run_dir(spark, "audit-test")
    run_transfer_audit(transfers._t(spark, f"{data_root}/sf0.001"), out)
    density = spark.read.parquet(f"{out}/money_densities").toPandas()
    areas = (density["density"] * (density["hi"] - density["lo"])).groupby(density["column"]).sum()
    assert len(areas) == 5 and np.allclose(areas, 1)
