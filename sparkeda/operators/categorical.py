"""Categorical statistics: frequency tables, shares, cardinality, rare and
dominant values, class balance, levels and top values.

All start from one shared frequency table: values are cast to text inside
the scan, reshaped to ``(variable, value)`` and counted with map-side
combining, so an identifier column with millions of values stays a
distributed table.  Rankings over such tables use distributed positions;
top-k lists use ``orderBy().limit(k)`` per variable, which keeps k rows per
task; only tables bounded by construction use a plain window.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkeda.functions.expr import as_text, long_form, rint_round, with_one_row
from sparkeda.operators.ranking import positions
from sparkeda.sources.workspace import ensure_checkpoint_dir


def frequencies(df: DataFrame, cols: Sequence[str], name: str = "variable") -> DataFrame:
    """(variable, value, count) for every non-null value of each column,
    compared exactly as stored (case and spaces matter)."""
    long = long_form(df, list(cols), [as_text(df, c) for c in cols], name=name, value="value")
    return long.where(F.col("value").isNotNull()).groupBy(name, "value").agg(F.count(F.lit(1)).alias("count"))


def with_all_variables(stats: DataFrame, df: DataFrame, cols: Sequence[str], name: str = "variable") -> DataFrame:
    """``stats`` with a row of nulls for each listed column that it lacks."""
    listing = df.sparkSession.createDataFrame([(c,) for c in cols], f"{name} string")
    return listing.join(F.broadcast(stats), name, "left")


def _totals(df: DataFrame, cols: Sequence[str], name: str = "variable") -> DataFrame:
    """(variable, non_null, rows): per-column non-null count and all rows."""
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"{c}__nn") for c in cols])
    structs = [
        F.struct(F.lit(c).alias(name), F.col(f"{c}__nn").alias("non_null"), F.col("_rows").alias("rows"))
        for c in cols
    ]
    return one.select(F.inline(F.array(*structs)))


def value_counts(df: DataFrame, cols: Sequence[str], name: str = "variable") -> DataFrame:
    """Frequency table with rank per variable by count descending, ties by
    value ascending (byte order)."""
    freq = frequencies(df, cols, name)
    return positions(freq, [F.col("count").desc(), F.col("value").asc()], "rank", within=[name]).select(
        name, "value", "count", "rank"
    )


def value_shares(df: DataFrame, cols: Sequence[str], decimals: int = 4, name: str = "variable") -> DataFrame:
    """Share of each value among the variable's non-null rows, in percent."""
    freq = frequencies(df, cols, name)
    tot = _totals(df, cols, name)
    j = freq.join(F.broadcast(tot), name)  # one row per listed column
    return j.select(
        name, "value", "count", rint_round(F.col("count") * 100.0 / F.col("non_null"), decimals).alias("share")
    )


def cardinality(df: DataFrame, cols: Sequence[str], id_threshold: int = 100, decimals: int = 2) -> DataFrame:
    """Distinct non-null values per column, as a percentage of all rows, and
    a possible-identifier flag.  Counts rows of the shared frequency table
    instead of several ``count(DISTINCT)`` (which would expand every row)."""
    freq = frequencies(df, cols, "column")
    d = freq.groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))
    tot = _totals(df, cols, "column")
    j = F.broadcast(tot).join(d, "column", "left").withColumn("distinct", F.coalesce("distinct", F.lit(0)).cast("bigint"))
    return j.select(
        "column",
        "distinct",
        rint_round(F.try_divide(F.col("distinct") * 100.0, F.col("rows")), decimals).alias("pct"),
        (F.col("distinct") > id_threshold).alias("possible_id"),
    )


def approx_cardinality(df: DataFrame, cols: Sequence[str], id_threshold: int = 100, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column (relative
    standard deviation ``rsd``); one pass, no shuffle of values."""
    one = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(f"{c}__d") for c in cols])
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__d").cast("bigint").alias("distinct_estimate")) for c in cols]
    out = one.select(F.inline(F.array(*structs)))
    return out.withColumn("possible_id", F.col("distinct_estimate") > id_threshold)


def rare_categories(df: DataFrame, col: str, below_pct: float = 1.0, decimals: int = 2) -> DataFrame:
    """Values whose rounded share of non-null rows is under ``below_pct``."""
    shares = value_shares(df, [col], decimals)
    return shares.where(F.col("share") < below_pct).select("value", "count", "share")


def dominant_category(df: DataFrame, cols: Sequence[str], above_pct: float = 50.0, name: str = "variable") -> DataFrame:
    """Most frequent value per variable (ties to the smallest value), its
    share of non-null rows and whether it exceeds ``above_pct``.  ``min_by``
    is an aggregate with map-side partial results, so no window is needed.  A
    variable without values has no top value, a count of 0 and no share."""
    freq = frequencies(df, cols, name)
    top = freq.groupBy(name).agg(
        F.min_by(F.struct(F.col("value"), F.col("count")), F.struct(-F.col("count"), F.col("value"))).alias("_t"),
        F.sum("count").alias("_non_null"),
    )
    share = F.col("_t.count") * 100.0 / F.col("_non_null")
    return with_all_variables(top, df, cols, name).select(
        name, F.col("_t.value").alias("top"), F.coalesce("_t.count", F.lit(0)).alias("count"), share.alias("share"),
        F.coalesce(share > above_pct, F.lit(False)).alias("dominant"),
    )


def class_balance(df: DataFrame, target: str, decimals: int = 4) -> DataFrame:
    """Count and percentage of all rows for each observed class of ``target``."""
    counts = df.groupBy(target).agg(F.count(F.lit(1)).alias("count")).where(F.col(target).isNotNull())
    rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    return counts.transform(with_one_row, rows).select(
        target, "count", rint_round(F.col("count") * 100.0 / F.col("_rows"), decimals).alias("pct")
    )


def category_levels(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Sorted distinct non-null values with their 1-based position."""
    name = name or col
    levels = df.select(F.col(col).alias(name)).where(F.col(name).isNotNull()).distinct()
    return positions(levels, [F.col(name).asc()], "position").select(F.col("position").cast("int"), name)


def top_values(df: DataFrame, cols: Sequence[str], k: int = 10, name: str = "variable") -> DataFrame:
    """The k most frequent values per variable (ties by value) with the share
    of all rows they cover.  One bounded top-k per listed variable."""
    freq = frequencies(df, cols, name)
    parts = [
        freq.where(F.col(name) == c).orderBy(F.col("count").desc(), F.col("value").asc()).limit(k) for c in cols
    ]
    top = reduce(DataFrame.unionByName, parts)
    rank = F.row_number().over(Window.partitionBy(name).orderBy(F.col("count").desc(), F.col("value").asc()))
    ranked = top.withColumn("rank", rank.cast("int"))
    rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    cover = ranked.groupBy(name).agg(F.sum("count").alias("_top"))
    return (
        ranked.join(cover, name)
        .transform(with_one_row, rows)
        .select(name, "rank", "value", "count", (F.col("_top") * 100.0 / F.col("_rows")).alias("coverage"))
    )


def categorical_profile(
    df: DataFrame, cols: Sequence[str], id_threshold: int = 100, top: int = 10, decimals: int = 2
) -> DataFrame:
    """Per text column: every value with its share of non-null rows and a rare
    flag when the column has at most ``id_threshold`` distinct values;
    otherwise the ``top`` values with their share of all rows and the
    coverage of the top list."""
    # The frequency table feeds the distinct counts and every column's part;
    # it is stored once in the shared checkpoint folder instead of being
    # recounted from the source for each of them.
    ensure_checkpoint_dir(df.sparkSession)
    freq = frequencies(df, cols, "column").checkpoint(eager=True)
    distinct = freq.groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))
    sizes = {r["column"]: r["distinct"] for r in distinct.collect()}  # one row per listed column
    tot = _totals(df, cols, "column")
    order = [F.col("count").desc(), F.col("value").asc()]
    parts = []
    for c in cols:
        d = sizes.get(c, 0)
        if d == 0:
            continue
        f = freq.where(F.col("column") == c)
        if d <= id_threshold:
            part = f.withColumn("rank", F.row_number().over(Window.partitionBy("column").orderBy(*order)))
            part = part.join(F.broadcast(tot), "column").select(
                "column", "rank", "value", "count",
                rint_round(F.col("count") * 100.0 / F.col("non_null"), decimals).alias("share"),
                F.lit(None).cast("double").alias("coverage"),
            )
            part = part.withColumn("rare", F.col("share") < 1.0)
        else:
            lim = f.orderBy(*order).limit(top)
            part = lim.withColumn("rank", F.row_number().over(Window.partitionBy("column").orderBy(*order)))
            cov = part.groupBy("column").agg(F.sum("count").alias("_top"))
            part = (
                part.join(cov, "column")
                .join(F.broadcast(tot), "column")
                .select(
                    "column", "rank", "value", "count",
                    rint_round(F.col("count") * 100.0 / F.col("rows"), decimals).alias("share"),
                    rint_round(F.col("_top") * 100.0 / F.col("rows"), decimals).alias("coverage"),
                )
                .withColumn("rare", F.lit(None).cast("boolean"))
            )
        parts.append(part.withColumn("distinct", F.lit(d).cast("bigint")))
    if not parts:
        empty = "column string, distinct bigint, rank bigint, value string, count bigint, share double, rare boolean, coverage double"
        return df.sparkSession.createDataFrame([], empty)
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "column", "distinct", F.col("rank").cast("bigint").alias("rank"), "value", "count", "share", "rare", "coverage"
    )
