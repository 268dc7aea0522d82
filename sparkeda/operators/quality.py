"""Data-quality audits: shape, schema, sizes, missing values, duplicates,
rule violations and balance reconciliation.

Every per-column report is one aggregate pass over the table (one
expression per column) followed by a reshape of the single result row, so
the cost is one scan whatever the number of columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkeda.functions.bins import bin_index
from sparkeda.functions.expr import (
    clean,
    count_where,
    is_missing,
    is_plain_number,
    long_form,
    rint_round,
    with_one_row,
)
from sparkeda.operators.ranking import small_rank


def _reshape_one_row(row_df: DataFrame, columns: Sequence[str], fields: Mapping[str, str], name: str = "column") -> DataFrame:
    """Turn a one-row aggregate with fields ``<col>__<stat>`` into one row per
    column.  ``fields`` maps stat name to its SQL type."""
    structs = [
        F.struct(
            F.lit(c).alias(name),
            *[F.col(f"{c}__{s}").cast(t).alias(s) for s, t in fields.items()],
        )
        for c in columns
    ]
    return row_df.select(F.inline(F.array(*structs)))


def shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def schema_report(df: DataFrame) -> DataFrame:
    """Position, name, Spark type name and non-missing count of each column."""
    aggs = [F.count(F.when(~is_missing(df, c), F.lit(1))).alias(f"{c}__non_null") for c in df.columns]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(c).alias("column"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"{c}__non_null").cast("bigint").alias("non_null"),
        )
        for i, c in enumerate(df.columns)
    ]
    return one.select(F.inline(F.array(*structs)))


_WIDTH = {
    T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8, T.FloatType: 4,
    T.DoubleType: 8, T.BooleanType: 1, T.DateType: 4, T.TimestampType: 8,
    T.TimestampNTZType: 8,
}


def size_report(df: DataFrame) -> DataFrame:
    """Logical bytes per column: UTF-8 bytes of text, type width times
    present values otherwise (NaN counts as present), plus a TOTAL row."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            aggs.append(F.coalesce(F.sum(F.octet_length(c)), F.lit(0)).cast("bigint").alias(f"{f.name}__bytes"))
        else:
            width = _WIDTH.get(type(f.dataType), 8)
            aggs.append((F.count(c) * width).cast("bigint").alias(f"{f.name}__bytes"))
    one = df.agg(*aggs).withColumn("TOTAL__bytes", sum((F.col(f"{c}__bytes") for c in df.columns), F.lit(0)))
    return _reshape_one_row(one, [*df.columns, "TOTAL"], {"bytes": "bigint"})


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``nulls`` (NULL or NaN) and ``rows``."""
    cols = list(cols or df.columns)
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[count_where(is_missing(df, c)).alias(f"{c}__nulls") for c in cols])
    long = _reshape_one_row(one, cols, {"nulls": "bigint"})
    return long.transform(with_one_row, one.select(F.col("_rows").alias("rows")))


def null_report(df: DataFrame, only_missing: bool = True, decimals: int = 2) -> DataFrame:
    """Missing count and percentage of all rows per column, largest first,
    ties by column name; one row per column, so the ranking is tiny."""
    counts = null_counts(df)
    if only_missing:
        counts = counts.where(F.col("nulls") > 0)
    pct = rint_round(F.try_divide(F.col("nulls") * 100.0, F.col("rows")), decimals)
    rank = small_rank([F.col("nulls").desc(), F.col("column").asc()])
    return counts.select(rank.cast("int").alias("rank"), "column", "nulls", pct.alias("pct"))


def null_total(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    cols = list(cols or df.columns)
    total = sum((count_where(is_missing(df, c)) for c in cols), F.lit(0))
    return df.agg(total.cast("bigint").alias("null_cells"))


def duplicate_report(df: DataFrame, key: Sequence[str] | None = None, decimals: int = 4) -> DataFrame:
    """Copies after the first of each distinct row (NULLs equal, NaN as NULL).

    ``key``: columns known to identify a row's content; only they are
    shuffled.  Without it the whole row is grouped.
    """
    if key:
        keyed = df.select(*key)
    else:
        keyed = df.select(*[clean(df, c).alias(c) for c in df.columns])
    groups = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_c"))
    out = groups.agg(F.sum("_c").alias("rows"), F.sum(F.col("_c") - 1).alias("duplicates"))
    out = out.select(
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("duplicates", F.lit(0)).cast("bigint").alias("duplicates"),
    )
    return out.withColumn("pct", rint_round(F.try_divide(F.col("duplicates") * 100.0, F.col("rows")), decimals))


def numeric_text_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Share of non-null text values that are plain decimal numbers once
    surrounding white space is trimmed."""
    aggs = []
    for c in cols:
        v = F.trim(F.col(c))
        aggs += [F.count(F.col(c)).alias(f"{c}__non_null"), count_where(is_plain_number(v)).alias(f"{c}__numeric")]
    one = df.agg(*aggs)
    long = _reshape_one_row(one, cols, {"non_null": "bigint", "numeric": "bigint"})
    return long.withColumn("share", F.try_divide(F.col("numeric").cast("double"), F.col("non_null")))


def negative_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    one = df.agg(*[count_where(clean(df, c) < 0).alias(f"{c}__negatives") for c in cols])
    return _reshape_one_row(one, cols, {"negatives": "bigint"})


def rule_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows meeting each named rule (a NULL predicate does not count)."""
    names = list(rules)
    one = df.agg(*[count_where(rules[n]).alias(f"{n}__rows") for n in names])
    return _reshape_one_row(one, names, {"rows": "bigint"}, name="rule")


def mismatch_predicate(
    df: DataFrame, before: str = "oldbalanceOrg", after: str = "newbalanceOrig", amount: str = "amount", tol: float = 1.0
) -> Column:
    """|before - after - amount| > tol; a NULL or NaN operand does not count."""
    gap = clean(df, before) - clean(df, after) - clean(df, amount)
    return F.coalesce(F.abs(gap) > tol, F.lit(False))


def balance_mismatch(df: DataFrame, tol: float = 1.0, **cols) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(mismatch_predicate(df, tol=tol, **cols)).alias("mismatches"),
    )


def balance_mismatch_by(df: DataFrame, by: str = "type", tol: float = 1.0, **cols) -> DataFrame:
    """Mismatch count per group (NULL group left out); zero groups appear."""
    return (
        df.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            count_where(mismatch_predicate(df, tol=tol, **cols)).alias("mismatches"),
        )
    )


def quality_summary(
    df: DataFrame,
    negative_cols: Sequence[str],
    mismatch_cols: Sequence[str] = (),
    mismatch: Column | None = None,
    key: Sequence[str] | None = None,
    decimals: int = 2,
) -> DataFrame:
    """One line per column in table order: type, missing percentage,
    duplicates (first line only), negatives (``negative_cols``) and balance
    mismatches (``mismatch_cols``).  One pass for the cell counts, one
    grouping for duplicates."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs.append(count_where(is_missing(df, c)).alias(f"{c}__nulls"))
    for c in negative_cols:
        aggs.append(count_where(clean(df, c) < 0).alias(f"{c}__neg"))
    if mismatch is not None:
        aggs.append(count_where(mismatch).alias("_mismatch"))
    one = df.agg(*aggs).transform(with_one_row, duplicate_report(df, key).select(F.col("duplicates").alias("_dups")))
    structs = []
    for i, c in enumerate(df.columns):
        structs.append(
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(c).alias("column"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                rint_round(F.try_divide(F.col(f"{c}__nulls") * 100.0, F.col("_rows")), decimals).alias("null_pct"),
                (F.col("_dups") if i == 0 else F.lit(None)).cast("bigint").alias("duplicates"),
                (F.col(f"{c}__neg") if c in negative_cols else F.lit(None)).cast("bigint").alias("negatives"),
                (F.col("_mismatch") if (c in mismatch_cols and mismatch is not None) else F.lit(None))
                .cast("bigint")
                .alias("mismatches"),
            )
        )
    return one.select(F.inline(F.array(*structs)))


def null_map(df: DataFrame, key: str, buckets: int = 100) -> DataFrame:
    """Missing share of every other column within equal-width ranges of
    ``key``; empty ranges are left out.  Output is buckets x columns rows."""
    others = [c for c in df.columns if c != key]
    rng = df.agg(F.min(key).cast("double").alias("_lo"), F.max(key).cast("double").alias("_hi"))
    k = F.col(key).cast("double")
    b = F.when(F.col("_lo") == F.col("_hi"), F.lit(0)).otherwise(bin_index(k, F.col("_lo"), F.col("_hi"), buckets))
    tagged = df.transform(with_one_row, rng).withColumn("_b", b)
    per = tagged.groupBy("_b").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[count_where(is_missing(df, c)).alias(f"{c}__nulls") for c in others],
    )
    long = long_form(
        per,
        others,
        [F.col(f"{c}__nulls").cast("bigint") for c in others],
        keys=[F.col("_b").cast("int").alias("bucket"), F.col("_rows").cast("bigint").alias("rows")],
        value="_nulls",
    )
    return long.select("bucket", "column", "rows", (F.col("_nulls") / F.col("rows")).alias("null_share"))
