"""Cleaning and feature derivation: deduplication, imputation, binning,
label decoding, log transforms and capping.

Statistics that drive a fill or a cap (medians, modes, fences) are small
tables computed once and joined back: a one-row table is broadcast, a
per-group table is joined on the group key so Spark (with adaptive
execution) can broadcast it when it is small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkeda.functions.expr import clean, clean_double, is_float_type, with_one_row
from sparkeda.functions.moments import corrected_skew
from sparkeda.operators.quantiles import _join_groups, broadcast_if_small, median_by, quantiles_by


def drop_duplicates(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct row.  NULLs match NULLs and NaN matches NULL;
    values are returned unchanged.

    ``key``: columns known to identify a row's content (rows equal in them
    are copies); the shuffle then hashes only the key.
    """
    if key:
        return df.dropDuplicates(list(key))
    floats = [f.name for f in df.schema.fields if is_float_type(f.dataType)]
    if not floats:
        return df.dropDuplicates()
    twins = {f"_nn_{c}": clean(df, c) for c in floats}
    subset = [c for c in df.columns if c not in floats] + list(twins)
    return df.withColumns(twins).dropDuplicates(subset).drop(*twins)


def impute_group_median(
    df: DataFrame, col: str, by: str, out: str | None = None, median_name: str | None = None
) -> DataFrame:
    """Fill NULLs of ``col`` with the median of its group; an all-NULL group
    stays NULL.  A row whose group key is NULL keeps its own value."""
    out = out or col
    med_name = median_name or "_median"
    med = broadcast_if_small(median_by(df.where(F.col(by).isNotNull()), clean(df, col), med_name, by=[by]))
    joined = df.join(med, on=by, how="left")
    filled = F.coalesce(clean_double(df, col), F.col(med_name))
    res = joined.withColumn(out, filled)
    return res if median_name else res.drop(med_name)


def mode_value(df: DataFrame, col: str) -> DataFrame:
    """One row, ``_mode``: the most frequent non-null value, ties to the
    smallest.  Counts are combined per value first, so a frequent value never
    lands whole in one task."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    return counts.agg(F.min_by(F.col(col), F.struct(-F.col("_c"), F.col(col))).alias("_mode"))


def impute_mode(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    out = out or col
    mode = mode_value(df, col)
    return df.transform(with_one_row, mode).withColumn(out, F.coalesce(F.col(col), F.col("_mode"))).drop(
        "_mode"
    )


def impute_median(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Fill NULLs with the column median; the result is a double column."""
    out = out or col
    med = median_by(df, clean(df, col), "_median")
    return (
        df.transform(with_one_row, med)
        .withColumn(out, F.coalesce(clean_double(df, col), F.col("_median")))
        .drop("_median")
    )


def derive_columns(df: DataFrame, exprs: Mapping[str, Column | str]) -> DataFrame:
    return df.withColumns({k: (v if isinstance(v, Column) else F.expr(v)) for k, v in exprs.items()})


def add_flag(df: DataFrame, name: str, predicate: Column | str) -> DataFrame:
    """1 where the predicate holds, else 0 (a NULL predicate gives 0)."""
    p = predicate if isinstance(predicate, Column) else F.expr(predicate)
    return df.withColumn(name, F.when(p, F.lit(1)).otherwise(F.lit(0)).cast("bigint"))


def cut(
    df: DataFrame,
    col: str,
    edges: Sequence[float],
    labels: Sequence[str],
    label_col: str,
    order_col: str | None = None,
) -> DataFrame:
    """Right-closed bins ``(edges[i], edges[i+1]]`` with labels and 1-based
    ordinals; values outside ``(edges[0], edges[-1]]`` and NULL give NULL."""
    x = F.col(col)
    label, order = None, None
    for i, lab in enumerate(labels):
        cond = (x > edges[i]) & (x <= edges[i + 1])
        label = F.when(cond, F.lit(lab)) if label is None else label.when(cond, F.lit(lab))
        order = F.when(cond, F.lit(i + 1)) if order is None else order.when(cond, F.lit(i + 1))
    out = {label_col: label}
    if order_col:
        out[order_col] = order.cast("int")
    return df.withColumns(out)


def decode_labels(
    df: DataFrame, col: str, codes: DataFrame, code_col: str, name_col: str, out: str
) -> DataFrame:
    """Replace a code by its name from a lookup table; an unknown code keeps
    its code as text and NULL stays NULL.  The lookup is an ordinary join,
    so Spark broadcasts it from its measured size."""
    lookup = codes.select(F.col(code_col).alias("_code"), F.col(name_col).alias("_name"))
    joined = df.join(lookup, df[col] == lookup["_code"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_name"), F.col(col).cast("string"))).drop("_code", "_name")


def skew_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with ``<col>__skew`` for each column (bias-corrected)."""
    aggs = []
    for c in cols:
        x = clean_double(df, c)
        aggs += [
            corrected_skew(F.count(x), F.skewness(x), F.min(x), F.max(x)).alias(f"{c}__skew"),
        ]
    return df.agg(*aggs)


def safe_log1p(x: Column) -> Column:
    """ln(1 + x); NULL for NULL, NaN and x <= -1."""
    return F.when(x > -1, F.log1p(x))


def log_transform_skewed(
    df: DataFrame, cols: Sequence[str], threshold: float = 2.0, suffix: str = "_log1p"
) -> DataFrame:
    """Add ``<col><suffix>`` = log1p(col) for every column whose skewness
    exceeds ``threshold``; other columns get the new column filled with NULL,
    so the schema does not depend on the data and nothing is collected."""
    skews = skew_table(df, cols)
    joined = df.transform(with_one_row, skews)
    out = {}
    for c in cols:
        x = clean_double(df, c)
        out[f"{c}{suffix}"] = F.when(F.col(f"{c}__skew") > threshold, safe_log1p(x))
    return joined.withColumns(out).drop(*[f"{c}__skew" for c in cols])


def upper_fence(df: DataFrame, col: str, k: float = 1.5, name: str = "_upper") -> DataFrame:
    q = quantiles_by(df, clean(df, col), [0.25, 0.75], ["_q1", "_q3"])
    return q.select((F.col("_q3") + k * (F.col("_q3") - F.col("_q1"))).alias(name))


def winsorize(df: DataFrame, col: str, k: float = 1.5, out: str | None = None) -> DataFrame:
    """Cap values above ``Q3 + k*IQR`` at that fence (upper side only); NULL
    stays NULL and no row is lost."""
    out = out or f"{col}_capped"
    fence = upper_fence(df, col, k)
    x = clean_double(df, col)
    capped = F.when(x > F.col("_upper"), F.col("_upper")).otherwise(x)
    return df.transform(with_one_row, fence).withColumn(out, capped).drop("_upper")


def join_group_stats(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    return _join_groups(df, stats, by, "left")
