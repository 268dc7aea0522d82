"""Small inputs with known pandas/NumPy answers, including odd rows."""

import math

import pytest
from pyspark.sql import functions as F

from sparkeda.functions.expr import rint_round
from sparkeda.operators import categorical, clean, distributions, numeric, quality


def one_col(spark, values, name="v", dtype="double"):
    cast = float if dtype == "double" else (lambda v: v)
    return spark.createDataFrame([(None if v is None else cast(v),) for v in values], f"{name} {dtype}")


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_describe_and_moments(spark):
    df = one_col(spark, [1, 2, 3, 4, 10, 50])
    r = numeric.column_stats(df, ["v"]).first()
    assert close(r["std"], 19.043809)
    assert (r["q25"], r["q50"], r["q75"]) == (2.25, 3.5, 8.5)
    s = numeric.moments(df, ["v"]).first()
    assert close(s["skew"], 2.306746) and close(s["kurtosis"], 5.405650)


@pytest.mark.parametrize(
    "values,std,skew,kurt",
    [([5, 5, 5, 5], 0.0, 0.0, 0.0), ([1, 2, 4], None, 0.935220, None), ([1, 2], None, None, None)],
)
def test_small_and_constant_moments(spark, values, std, skew, kurt):
    s = numeric.moments(one_col(spark, values), ["v"]).first()
    if std is not None:
        assert close(s["std"], std)
    assert close(s["skew"], skew) and close(s["kurtosis"], kurt)


def test_single_value(spark):
    r = numeric.column_stats(one_col(spark, [7]), ["v"]).first()
    assert r["std"] is None and (r["q25"], r["q50"], r["q75"]) == (7, 7, 7)


def test_nan_counts_as_missing(spark):
    df = one_col(spark, [1.0, float("nan"), None, 3.0])
    r = numeric.column_stats(df, ["v"]).first()
    assert r["n"] == 2 and r["mean"] == 2.0
    assert quality.null_total(df).first()["null_cells"] == 2


def test_half_even_rounding(spark):
    df = one_col(spark, [0.125, 2.675, 1.005, 0.285])
    got = [r[0] for r in df.select(rint_round(F.col("v"), 2)).collect()]
    assert got == [0.12, 2.68, 1.0, 0.28]


def test_duplicates_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a int, b int")
    assert quality.duplicate_report(df).first()["duplicates"] == 1


def test_numeric_text(spark):
    df = spark.createDataFrame([("C1",), ("1d",), (" 2 ",)], "s string")
    r = quality.numeric_text_report(df, ["s"]).first()
    assert (r["non_null"], r["numeric"]) == (3, 1)


def test_group_median_fill_keeps_null_key_value(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 4.0), (None, 9.0), ("b", None)], "g string, v double")
    out = clean.impute_group_median(df, "v", "g").collect()
    got = sorted((r["g"] or "", r["v"]) for r in out)
    assert got == [("", 9.0), ("a", 1.0), ("a", 2.5), ("a", 4.0), ("b", None)]


def test_mode_ties_to_smallest(spark):
    df = spark.createDataFrame([(c,) for c in "babacc"], "c string")
    assert clean.mode_value(df, "c").first()["_mode"] == "a"


def test_age_bins_closed_on_the_right(spark):
    df = one_col(spark, [0, 0.42, 12, 12.5, 100, 101, None], "age")
    out = clean.cut(df, "age", [0, 12, 18, 35, 60, 100], list("ABCDE"), "g", "o").collect()
    assert [r["o"] for r in out] == [None, 1, 1, 2, 5, None, None]


def test_constant_histogram_widens_range(spark):
    long = one_col(spark, [5, 5], "x")
    rows = distributions.histogram(long, 2).orderBy("bin").collect()
    assert [(r["lo"], r["hi"], r["count"]) for r in rows] == [(4.5, 5.0, 0), (5.0, 5.5, 2)]


def test_value_counts_keep_case_and_spaces(spark):
    df = spark.createDataFrame([("PAYMENT",), ("PAYMENT ",), ("payment",), ("PAYMENT",), (None,)], "t string")
    rows = categorical.value_counts(df, ["t"]).orderBy("rank").collect()
    assert [(r["value"], r["count"], r["rank"]) for r in rows] == [("PAYMENT", 2, 1), ("PAYMENT ", 1, 2), ("payment", 1, 3)]


def test_winsorize_keeps_nulls_and_rows(spark):
    df = one_col(spark, [1, 2, 3, 4, 100, None], "fare")
    out = clean.winsorize(df, "fare").collect()
    assert len(out) == 6 and out[5]["fare_capped"] is None and out[4]["fare_capped"] < 100


def test_columns_without_values_are_kept(spark):
    from sparkeda.operators import categorical, numeric
    from sparkeda.plans.passengers import describe_all

    df = spark.createDataFrame([(1.0, None, "a", None), (2.0, None, "a", None)], "x double, none double, t string, blank string")
    fences = {r.column: r for r in numeric.iqr_fences(df, ["x", "none"]).collect()}
    assert fences["none"].q1 is None and fences["x"].q1 == 1.25
    report = {r.column: r for r in numeric.outlier_report(df, ["x", "none"]).collect()}
    assert (report["none"].outliers, report["none"].pct, report["none"].max) == (0, 0.0, None)
    top = {r.variable: r for r in categorical.dominant_category(df, ["t", "blank"]).collect()}
    assert (top["blank"].top, top["blank"]["count"], top["blank"].dominant) == (None, 0, False) and top["t"].dominant
    labels = {r.column: r for r in describe_all(df, ["x"], ["t", "blank"]).collect()}
    assert (labels["blank"]["count"], labels["blank"].unique, labels["blank"].top) == (0, 0, None)
