"""The paths built for very large inputs, forced on small data: bracketed
exact quantiles, distributed positions, hash-draw samples."""

import re

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkeda.operators.comparison import largest_gap
from sparkeda.operators.distributions import histogram
from sparkeda.operators.quantiles import quantiles_by
from sparkeda.operators.ranking import positions
from sparkeda.operators.rows import sample_n
from sparkeda.plans import fraud, transfers
from sparkeda.sources import workspace

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
NAMES = [f"p{i}" for i in range(len(PROBS))]


def _by_group(rows):
    return {r["g"]: [r[n] for n in NAMES] for r in rows}


def test_bracketed_quantiles_equal_percentile(spark):
    df = spark.range(0, 30000).select(
        (F.col("id") % 3).alias("g"),
        F.when(F.col("id") % 7 == 0, F.lit(5.0)).otherwise(F.floor(F.rand(3) * 500)).alias("v"),
    )
    exact = _by_group(quantiles_by(df, "v", PROBS, NAMES, by=["g"]).collect())
    forced = _by_group(quantiles_by(df, "v", PROBS, NAMES, by=["g"], max_exact=300, accuracy=500).collect())
    assert exact == forced


def test_bracketed_quantiles_hot_value(spark):
    # one value repeated across a third of the rows, as a hot key would be
    df = spark.range(0, 9000).select(F.when(F.col("id") % 3 == 0, F.lit(42.0)).otherwise(F.col("id").cast("double")).alias("v"))
    a = quantiles_by(df, "v", PROBS, NAMES).first()
    b = quantiles_by(df, "v", PROBS, NAMES, max_exact=100, accuracy=200).first()
    x = np.array([r[0] for r in df.collect()])
    assert [a[n] for n in NAMES] == [b[n] for n in NAMES]
    assert np.allclose([a[n] for n in NAMES], np.quantile(x, PROBS))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=60))
def test_quantiles_match_numpy(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    got = quantiles_by(df, "v", PROBS, NAMES, max_exact=5, accuracy=20).first()
    present = [x for x in xs if x is not None]
    if not present:
        assert all(got[n] is None for n in NAMES)
    else:
        assert np.allclose([got[n] for n in NAMES], np.quantile(present, PROBS), rtol=1e-12, atol=1e-9)


def test_positions_gap_free_and_ordered(spark, data_root):
    out = transfers.transfers_by_amount(spark, f"{data_root}/odd").toPandas().sort_values("position")
    assert out["position"].tolist() == list(range(1, len(out) + 1))
    amounts = out["amount"].to_numpy()
    present = amounts[~np.isnan(amounts.astype(float))]
    assert (np.diff(present) <= 0).all()
    assert np.isnan(amounts[len(present):].astype(float)).all()


def test_positions_within_groups(spark):
    df = spark.range(0, 5000).select((F.col("id") % 4).alias("g"), (F.col("id") * 7919 % 1000).alias("v")).repartition(7)
    out = positions(df, [F.col("v").asc()], "rank", within=["g"]).toPandas()
    for _, g in out.groupby("g"):
        g = g.sort_values("rank")
        assert g["rank"].tolist() == list(range(1, len(g) + 1))
        assert (np.diff(g["v"].to_numpy()) >= 0).all()


def test_sample_exact_size_and_repeatable(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/transfers.parquet")
    a = sample_n(df, 1000, 42)
    b = sample_n(df.repartition(5), 1000, 42)
    ra, rb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert len(ra) == 1000 and ra == rb
    c = sorted(map(tuple, sample_n(df, 1000, 7).collect()))
    assert c != ra
    whole = {}
    for r in df.collect():
        whole[tuple(r)] = whole.get(tuple(r), 0) + 1
    for r in set(ra):
        assert ra.count(r) <= whole[r]


def test_sample_whole_table_when_small(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/transfers.parquet")
    assert sample_n(df, 100_000, 42).count() == df.count()


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gap_sorts_ranges_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "TASK_ROWS", 100)
    monkeypatch.setattr(workspace, "checkpoint_root", lambda spark: str(tmp_path))
    values = spark.range(4000).select(F.lit("a").alias("g"), F.floor(F.col("id") / 2).cast("double").alias("x"), (F.col("id") % 2).alias("one"), (F.col("id") % 3).alias("other"))
    found = largest_gap(values, ["g"]).first()
    sums = values.toPandas().groupby("x")[["one", "other"]].sum().cumsum()
    shares = sums / sums.iloc[-1]
    assert (found.one, found.other) == tuple(sums.iloc[-1])
    assert found.distance == pytest.approx((shares.one - shares.other).abs().max())
    ranges = spark.read.parquet(str(tmp_path / "sparkeda/value-ranges/*/ranges"))
    assert ranges.groupBy("_range").count().agg(F.max("count")).first()[0] < 400


def test_histogram_computes_each_bin_once(spark):
    plan = plan_of(histogram(spark.range(100).select(F.col("id").cast("double").alias("x")), 10))
    assert plan.count("FLOOR(") == 1


def test_history_sorts_meetings_in_bounded_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "TASK_ROWS", 10)
    money = [F.lit(1.0).alias(c) for c in transfers.MONEY_COLUMNS]
    spark.range(370).select(
        F.col("id").alias("txn_id"), (F.col("id") % 50 + 1).alias("step"), F.lit("PAYMENT").alias("type"), *money, F.concat(F.lit("C"), F.col("id") % 20).alias("nameOrig"),
        F.concat(F.lit("M"), F.col("id") % 7).alias("nameDest"), F.lit(0).cast("tinyint").alias("isFraud"), F.lit(0).cast("tinyint").alias("isFlaggedFraud"),
    ).write.parquet(f"{tmp_path}/transfers.parquet")
    found = fraud.transfer_history_features(spark, str(tmp_path))
    assert re.search(r"hashpartitioning\(nameOrig#\d+, nameDest#\d+, 37\)", plan_of(found))
    assert found.count() == 370
