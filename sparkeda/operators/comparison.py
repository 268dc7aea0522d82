"""Comparison of two distributions by the largest gap between their running shares.

For every x the share of values up to x is compared on both sides; the largest
difference is 0 for equal distributions and 1 for ones that don't overlap.  It is
the two-sample Kolmogorov-Smirnov distance and doesn't change when both sides are rescaled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkeda.functions.expr import safe_div
from sparkeda.operators.quantiles import broadcast_if_small
from sparkeda.sources.workspace import run_dir, tasks_for


def largest_gap(counts: DataFrame, by: Sequence[str], value: str = "x", one: str = "one", other: str = "other") -> DataFrame:
    """``by``, the number of values on either side (``one`` and ``other``) and their
    ``distance``, which is null if a side has no values.

    ``counts`` says how often each value occurs on the one and the other side.  A
    value may have several rows, but one task reads them all, so frequent values
    should be counted before.  Columns of ``by`` and the values must not be null.

    The values are sorted across the cluster into ranges of bounded size.  Each
    range adds up its own rows, and starts from the sums of the ranges before it,
    so no group has to fit one task.
    """
    spark, by = counts.sparkSession, list(by)
    folder = run_dir(spark, "value-ranges")
    counts.select(*by, value, F.col(one).alias("_one"), F.col(other).alias("_other")).write.parquet(f"{folder}/counts")
    stored = spark.read.parquet(f"{folder}/counts")
    tasks = tasks_for(spark, stored.count())
    # Stored, as another run of the sort might draw other limits.
    stored.repartitionByRange(tasks, *by, value).withColumn("_range", F.spark_partition_id()).write.parquet(f"{folder}/ranges")
    ranges = spark.read.parquet(f"{folder}/ranges")
    sums = ranges.groupBy(*by, "_range").agg(F.sum("_one").alias("_one"), F.sum("_other").alias("_other"))
    # One row for each range that a group reaches into.
    group = Window.partitionBy(*by)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        *by, "_range",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("_one", "_other")],
        *[F.sum(c).over(group).alias(f"{c}_all") for c in ("_one", "_other")],
    )
    # Rows of the same value count together.
    upto = Window.partitionBy(*by, "_range").orderBy(value).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = ranges.repartitionByRange(tasks, "_range").select(*by, "_range", *[F.sum(c).over(upto).alias(c) for c in ("_one", "_other")])
    share = [safe_div(F.col(f"{c}_before") + F.col(c), F.col(f"{c}_all")) for c in ("_one", "_other")]
    gaps = running.join(broadcast_if_small(starts), [*by, "_range"]).select(*by, "_one_all", "_other_all", F.abs(share[0] - share[1]).alias("_gap"))
    return gaps.groupBy(*by).agg(F.max("_one_all").alias(one), F.max("_other_all").alias(other), F.max("_gap").alias("distance"))
