"""Profiles of whole tables whose columns are chosen by their types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkeda.functions.expr import clean
from sparkeda.operators.categorical import frequencies
from sparkeda.operators.numeric import numeric_profile
from sparkeda.sources.tables import read_table

_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
_STATISTICS = ["mean", "std", "min", "q25", "q50", "q75", "max", "cv", "skew", "kurtosis"]


def kind_of(field: T.StructField) -> str:
    if isinstance(field.dataType, _NUMBERS):
        return "numeric"
    return "categorical" if isinstance(field.dataType, (T.StringType, T.BooleanType)) else "other"


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """One row for each column of ``df``: its kind, rows and missing values;
    describe and shape statistics of numbers; distinct values and the most
    frequent one (ties to the smallest) of text and booleans."""
    kinds = {f.name: kind_of(f) for f in df.schema}
    columns = df.sparkSession.createDataFrame(
        [(table, i, name, kind) for i, (name, kind) in enumerate(kinds.items(), 1)], "table string, position int, column string, kind string"
    )
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(clean(df, c)).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    sizes = one.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col("_rows").alias("rows"), (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"))
            for i, c in enumerate(df.columns)
        ]))
    )
    numbers = [c for c, kind in kinds.items() if kind == "numeric"]
    labels = [c for c, kind in kinds.items() if kind == "categorical"]
    out = columns.join(F.broadcast(sizes), "column")
    if numbers:
        out = out.join(F.broadcast(numeric_profile(df, numbers).select("column", *_STATISTICS)), "column", "left")
    else:
        out = out.withColumns({c: F.lit(None).cast("double") for c in _STATISTICS})
    if labels:
        tops = frequencies(df, labels, "column").groupBy("column").agg(
            F.count(F.lit(1)).alias("distinct"), F.min_by(F.struct("value", "count"), F.struct(-F.col("count"), F.col("value"))).alias("_top")
        )
        out = out.join(F.broadcast(tops), "column", "left").withColumns({"top": F.col("_top.value"), "freq": F.col("_top.count")})
    else:
        out = out.withColumns({"distinct": F.lit(None).cast("bigint"), "top": F.lit(None).cast("string"), "freq": F.lit(None).cast("bigint")})
    is_label = F.col("kind") == "categorical"
    return out.select(
        "table", "position", "column", "kind", "rows", "nulls", *_STATISTICS,
        F.when(is_label, F.coalesce("distinct", F.lit(0).cast("bigint"))).alias("distinct"), "top",
        F.when(is_label, F.coalesce("freq", F.lit(0).cast("bigint"))).alias("freq"),
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the transfers, passengers, flower samples and orders tables."""
    tables = ["transfers", "passengers", "flower_samples", "orders"]
    return reduce(DataFrame.unionByName, [profile_table(read_table(spark, data_dir, t), t) for t in tables])
