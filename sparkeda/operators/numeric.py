"""Numeric statistics: describe, moments, distribution flags, skew classes,
log-transform effect, Tukey fences and outliers, top variability.

Columns are reshaped to a long ``(column, x)`` form inside the scan, so one
grouped aggregate serves any number of columns (no wide aggregate buffer
that outgrows whole-stage codegen) and the exact quantile engine sees one
group per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkeda.functions.expr import clean_double, count_where, long_form, rint_round, with_one_row
from sparkeda.functions.moments import kurtosis_from, moment_aggs, skew_from
from sparkeda.operators.clean import safe_log1p
from sparkeda.operators.quantiles import _join_groups, quantiles_by
from sparkeda.operators.ranking import small_rank

QUARTILES = [0.25, 0.5, 0.75]


def _rounded(name: str, decimals: int) -> Column:
    return rint_round(F.col(name), decimals).alias(name)


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def numeric_long(df: DataFrame, cols: Sequence[str], keys: Sequence = (), name: str = "column") -> DataFrame:
    """(keys..., column, x) with x the cleaned double value (NaN as NULL)."""
    return long_form(df, list(cols), [clean_double(df, c) for c in cols], keys=keys, name=name, value="x")


def column_list(df: DataFrame, cols: Sequence[str], name: str = "column") -> DataFrame:
    """A tiny table listing the requested columns, to keep all-NULL columns."""
    spark = df.sparkSession
    return spark.createDataFrame([(c, i) for i, c in enumerate(cols)], f"{name} string, _order int")


def column_stats(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float] = QUARTILES,
    names: Sequence[str] = ("q25", "q50", "q75"),
    by: Sequence[str] = (),
    name: str = "column",
) -> DataFrame:
    """Moments (n, mean, std, min, max, g1, g2) and exact quantiles per
    column (and group), from one aggregate pass on the common path."""
    long = numeric_long(df, cols, keys=list(by), name=name)
    return quantiles_by(long, "x", probs, names, by=[*by, name], extra=moment_aggs(F.col("_x")))


def _with_all_columns(stats: DataFrame, df: DataFrame, cols: Sequence[str], name: str = "column") -> DataFrame:
    listing = column_list(df, cols, name)
    return _join_groups(listing, stats, [name], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    )


def describe(df: DataFrame, cols: Sequence[str], decimals: int = 2, name: str = "column") -> DataFrame:
    """count, mean, std (n-1), min, quartiles (linear), max per column."""
    st = _with_all_columns(column_stats(df, cols, name=name), df, cols, name)
    return st.select(
        name,
        F.col("n").alias("count"),
        *[_rounded(c, decimals) for c in ("mean", "std", "min", "q25", "q50", "q75", "max")],
    )


def numeric_profile(
    df: DataFrame, cols: Sequence[str], decimals: int = 2, shape_decimals: int = 4, stats: DataFrame | None = None
) -> DataFrame:
    """Describe plus coefficient of variation, skew and excess kurtosis,
    the last three computed from unrounded values.  ``stats``: a stored
    :func:`column_stats` result to reuse instead of recomputing."""
    st = _with_all_columns(stats if stats is not None else column_stats(df, cols), df, cols)
    cv = F.try_divide(F.col("std"), F.col("mean"))
    return st.select(
        "column",
        F.col("n").alias("count"),
        *[_rounded(c, decimals) for c in ("mean", "std", "min", "q25", "q50", "q75", "max")],
        rint_round(cv, shape_decimals).alias("cv"),
        rint_round(skew_from(), shape_decimals).alias("skew"),
        rint_round(kurtosis_from(), shape_decimals).alias("kurtosis"),
    )


def moments(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), name: str = "column") -> DataFrame:
    """n, mean, std, min, max, skew, kurtosis per column without quantiles."""
    long = numeric_long(df, cols, keys=list(by), name=name)
    st = long.groupBy(*by, name).agg(*moment_aggs(F.col("x")))
    return st.select(*by, name, "n", "mean", "std", "min", "max", skew_from().alias("skew"), kurtosis_from().alias("kurtosis"))


def shape_stats(df: DataFrame, cols: Sequence[str], decimals: int = 3, name: str = "variable") -> DataFrame:
    st = moments(df, cols, name=name)
    st = _join_groups(column_list(df, cols, name), st, [name], "left")
    return st.select(
        name,
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        rint_round(F.col("skew"), decimals).alias("skew"),
        rint_round(F.col("kurtosis"), decimals).alias("kurtosis"),
    )


def distribution_flags(
    df: DataFrame,
    cols: Sequence[str],
    gap_limit: float = 0.1,
    cv_limit: float = 1.0,
    skew_limit: float = 1.0,
    tail_limit: float = 3.0,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Mean-median gap, variation, skew and heavy-tail flags per column; a
    zero mean gives gap 0 and cv 0, a NULL statistic gives a false flag.
    ``stats``: a stored :func:`column_stats` result (its ``q50`` is the median)."""
    if stats is not None:
        st = _with_all_columns(stats.withColumnRenamed("q50", "median"), df, cols)
    else:
        st = _with_all_columns(column_stats(df, cols, [0.5], ["median"]), df, cols)
    mean = F.col("mean")
    gap = F.when(mean == 0, F.lit(0.0)).otherwise(F.abs(mean - F.col("median")) / F.abs(mean))
    cv = F.when(mean == 0, F.lit(0.0)).otherwise(F.col("std") / mean)
    t = st.select(
        "column", "mean", "median", gap.alias("gap"), cv.alias("cv"),
        skew_from().alias("skew"), kurtosis_from().alias("kurtosis"),
    )
    return t.select(
        "*",
        _false_if_null(F.col("gap") > gap_limit).alias("gap_flag"),
        _false_if_null(F.col("cv") > cv_limit).alias("cv_flag"),
        _false_if_null(F.abs(F.col("skew")) > skew_limit).alias("skew_flag"),
        _false_if_null(F.col("kurtosis") > tail_limit).alias("tail_flag"),
    )


def skew_class(skew: Column, band: float = 0.5) -> Column:
    """'normal' if |skew| < band, 'right' if skew >= band, else 'left'."""
    return (
        F.when(skew.isNull(), F.lit(None).cast("string"))
        .when(F.abs(skew) < band, "normal")
        .when(skew >= band, "right")
        .otherwise("left")
    )


def classify_skew(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    st = _join_groups(column_list(df, cols), moments(df, cols), ["column"], "left")
    return st.select("column", "skew", skew_class(F.col("skew")).alias("shape"))


def log_transform_effect(df: DataFrame, cols: Sequence[str], threshold: float = 2.0) -> DataFrame:
    """Mean, median and skew before and after log1p for columns whose skew
    exceeds ``threshold``; improved = |skew after| < |skew before|."""
    entries = []
    for c in cols:
        x = clean_double(df, c)
        for stage, v in (("before", x), ("after", safe_log1p(x))):
            entries.append(F.struct(F.lit(c).alias("column"), F.lit(stage).alias("stage"), v.alias("x")))
    long = df.select(F.inline(F.array(*entries)))
    st = quantiles_by(long, "x", [0.5], ["median"], by=["column", "stage"], extra=moment_aggs(F.col("_x")))
    st = st.select("column", "stage", "mean", "median", skew_from().alias("skew"))
    b = st.where(F.col("stage") == "before").select(
        "column", F.col("mean").alias("mean_before"), F.col("median").alias("median_before"), F.col("skew").alias("skew_before")
    )
    a = st.where(F.col("stage") == "after").select(
        "column", F.col("mean").alias("mean_after"), F.col("median").alias("median_after"), F.col("skew").alias("skew_after")
    )
    out = b.where(F.col("skew_before") > threshold).join(a, "column", "left")
    improved = F.when(
        F.col("skew_after").isNotNull() & F.col("skew_before").isNotNull(),
        F.abs(F.col("skew_after")) < F.abs(F.col("skew_before")),
    )
    return out.select(
        "column", "mean_before", "median_before", "skew_before",
        "mean_after", "median_after", "skew_after", improved.alias("improved"),
    )


def iqr_fences(
    df: DataFrame, cols: Sequence[str], k: float = 1.5, by: Sequence[str] = (), name: str = "column"
) -> DataFrame:
    """q1, q3, iqr and the fences q1 - k iqr and q3 + k iqr per column; a column
    without values has null ones (not listed for groups of ``by``)."""
    long = numeric_long(df, cols, keys=list(by), name=name)
    q = quantiles_by(long, "x", [0.25, 0.75], ["q1", "q3"], by=[*by, name])
    if not by:
        q = _join_groups(column_list(df, cols, name), q, [name], "left")
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        *by, name, "q1", "q3", iqr.alias("iqr"),
        (F.col("q1") - k * iqr).alias("lower"), (F.col("q3") + k * iqr).alias("upper"),
    )


def outlier_rows(df: DataFrame, col: str, k: float = 1.5, side: str = "both") -> DataFrame:
    """Rows whose value lies strictly outside the Tukey fences."""
    fences = iqr_fences(df, [col], k).select("lower", "upper")
    x = clean_double(df, col)
    lo, hi = x < F.col("lower"), x > F.col("upper")
    cond = {"both": lo | hi, "upper": hi, "lower": lo}[side]
    return df.transform(with_one_row, fences).where(F.coalesce(cond, F.lit(False))).select(*df.columns)


def outlier_report(
    df: DataFrame, cols: Sequence[str], k: float = 1.5, side: str = "both", decimals: int = 2, name: str = "column"
) -> DataFrame:
    """Fences, outlier count, its percentage of all rows, and the maximum."""
    fences = iqr_fences(df, cols, k, name=name)
    long = numeric_long(df, cols, keys=[F.lit(1).alias("_one")], name=name)
    j = long.join(F.broadcast(fences), name)
    x = F.col("x")
    lo, hi = x < F.col("lower"), x > F.col("upper")
    cond = {"both": lo | hi, "upper": hi, "lower": lo}[side]
    counts = j.groupBy(name).agg(count_where(cond).alias("outliers"), F.max(x).alias("max"))
    counts = _join_groups(fences, counts, [name], "left").withColumn("outliers", F.coalesce("outliers", F.lit(0)))
    rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    return counts.transform(with_one_row, rows).withColumn(
        "pct", rint_round(F.try_divide(F.col("outliers") * 100.0, F.col("_rows")), decimals)
    ).drop("_rows")


def top_variability(df: DataFrame, cols: Sequence[str], k: int = 3) -> DataFrame:
    """The k columns with the largest signed std/mean (NULL cv left out)."""
    st = moments(df, cols)
    cv = st.select("column", F.try_divide(F.col("std"), F.col("mean")).alias("cv")).where(F.col("cv").isNotNull())
    ranked = cv.select(small_rank([F.col("cv").desc(), F.col("column").asc()]).cast("int").alias("rank"), "column", "cv")
    return ranked.where(F.col("rank") <= k)
