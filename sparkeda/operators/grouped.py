"""Grouped statistics: target rates, rate ratios, pivots, per-group
descriptive statistics and medians, and side-by-side rate dashboards.

Group keys with a NULL value are left out of grouped reports.  Every report
is one grouped aggregate; a dashboard over several dimensions reshapes each
row to one entry per dimension inside the scan and groups once, instead of
running one job per dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkeda.functions.expr import as_text, clean_double, rint_round
from sparkeda.operators.quantiles import median_by


def _rate(target: str):
    return F.avg(F.col(target).cast("double")) * 100.0


def target_rate(df: DataFrame, target: str) -> DataFrame:
    """rows, positives (sum of the 0/1 target) and rate = 100 * positives / rows."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(target)).cast("bigint").alias("survivors"),
    ).withColumn("rate", F.try_divide(F.col("survivors") * 100.0, F.col("rows")))


def rate_by(df: DataFrame, target: str, by: Sequence[str] | str, rate_name: str = "rate") -> DataFrame:
    """rows and 100 * mean(target) per observed, non-null group."""
    by = [by] if isinstance(by, str) else list(by)
    keep = df
    for b in by:
        keep = keep.where(F.col(b).isNotNull())
    return keep.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), _rate(target).alias(rate_name))


def rate_ratio(df: DataFrame, target: str, comparisons: Sequence[tuple[str, str, object, object]]) -> DataFrame:
    """One row per comparison ``(label, column, a, b)``: the rates of the
    groups ``column = a`` and ``column = b`` and their ratio (NULL when the
    second rate is 0 or a group is empty).  One pass for all comparisons."""
    aggs = []
    for i, (_, c, a, b) in enumerate(comparisons):
        t = F.col(target).cast("double")
        aggs += [
            (F.avg(F.when(F.col(c) == F.lit(a), t)) * 100.0).alias(f"_a{i}"),
            (F.avg(F.when(F.col(c) == F.lit(b), t)) * 100.0).alias(f"_b{i}"),
        ]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(label).alias("comparison"),
            F.col(f"_a{i}").alias("rate_a"),
            F.col(f"_b{i}").alias("rate_b"),
            F.try_divide(F.col(f"_a{i}"), F.col(f"_b{i}")).alias("ratio"),
        )
        for i, (label, *_rest) in enumerate(comparisons)
    ]
    return one.select(F.inline(F.array(*structs)))


def pivot_rate(df: DataFrame, target: str, index: str, columns: str) -> DataFrame:
    """Long form of the rate pivot: one row per observed (index, columns)
    cell with rows and rate.  Use ``pivot`` on the result for the wide
    heatmap; keeping it long avoids collecting the column values first."""
    return rate_by(df, target, [index, columns])


def group_stats(df: DataFrame, by: str, cols: Sequence[str], decimals: int = 2, name: str = "variable") -> DataFrame:
    """count, mean, std (n-1), min, max per group and variable."""
    entries = [F.struct(F.lit(c).alias(name), clean_double(df, c).alias("x")) for c in cols]
    long = df.where(F.col(by).isNotNull()).select(F.col(by), F.inline(F.array(*entries)))
    st = long.groupBy(by, name).agg(
        F.count("x").alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    return st.select(
        by, name, "count",
        *[rint_round(F.col(c), decimals).alias(c) for c in ("mean", "std", "min", "max")],
    )


def group_median(df: DataFrame, by: str, col: str, count_name: str = "n", median_name: str = "median") -> DataFrame:
    """Non-null count and exact median of ``col`` per observed group."""
    keep = df.where(F.col(by).isNotNull())
    groups = keep.groupBy(by).agg(F.count(clean_double(df, col)).alias(count_name))
    med = median_by(keep, clean_double(df, col), median_name, by=[by])
    return groups.join(med, by, "left")


def rate_dashboard(df: DataFrame, target: str, dims: Sequence[str]) -> DataFrame:
    """Rows and rate for every observed non-null value of each dimension;
    values as text.  A NULL value is left out of its dimension only."""
    entries = [F.struct(F.lit(d).alias("dimension"), as_text(df, d).alias("value")) for d in dims]
    long = df.select(F.col(target), F.inline(F.array(*entries))).where(F.col("value").isNotNull())
    return long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("rows"), _rate(target).alias("rate"))
