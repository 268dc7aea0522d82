"""Matching of rows with earlier or similar rows of the same group, without
holding a group in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkeda.operators.quantiles import broadcast_if_small
from sparkeda.sources.workspace import ensure_checkpoint_dir


def latest_before(rows: DataFrame, by: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the latest ``value`` that isn't null among the earlier rows of the
    same ``by``, which must not be null; earlier by ``order``, which must be unique.

    Rows are sorted across the cluster.  Each range of the sort is searched by
    itself, and a group that runs on from earlier ranges starts with their last value.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ranges = rows.orderBy(by, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    # At most one group is cut at each end of a range.
    cut = ranges.groupBy(by).agg(F.min("_range").alias("_first"), F.max("_range").alias("_last")).where("_first < _last").select(by)
    last = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
    ends = ranges.join(broadcast_if_small(cut), by).groupBy(by, "_range").agg(last.alias("_end"))
    before = Window.partitionBy(by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = broadcast_if_small(ends.select(by, "_range", F.last("_end", True).over(before).alias("_start")))
    inside = Window.partitionBy(by, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = ranges.join(starts, [by, "_range"], "left").withColumn(name, F.coalesce(F.last(value, True).over(inside), "_start"))
    return found.drop("_range", "_start")


def close_pairs(rows: DataFrame, by: Sequence[str], time: str, key: str, amount: str, within: int, share: float) -> DataFrame:
    """Pairs of rows, as structs ``first`` and ``second``, that agree on ``by`` without
    nulls, lie at most ``within`` apart in ``time``, and whose amounts (never negative) differ
    by at most ``share`` of the larger.  The first is the earlier one, then that of the smaller ``key``.

    Rows meet in cells of time and amount, so those of a frequent group are compared with
    their neighbours only; groups of a single row are left out before.
    """
    repeated = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*by)
    rows = rows.join(repeated, list(by), "left_semi")
    # Amounts a share apart fall into the same or the next cell.
    cell = F.when(F.col(amount) > 0, F.floor(F.log(F.col(amount)) / (-math.log(1 - share) * (1 + 1e-9))))
    cells = rows.select(*by, F.coalesce(cell, F.lit(-(2**40))).alias("_cell"), F.floor(F.col(time) / (within + 1)).alias("_span"), F.struct("*").alias("second"))
    one = cells.withColumnRenamed("second", "first")
    one = one.withColumn("_cell", F.explode(F.array(*[F.col("_cell") + i for i in (-1, 0, 1)]))).withColumn("_span", F.explode(F.array("_span", F.col("_span") + 1)))
    a, b = (lambda c: F.col(f"first.{c}")), (lambda c: F.col(f"second.{c}"))
    later = (a(time) < b(time)) | ((a(time) == b(time)) & (a(key) < b(key)))
    near = (b(time) - a(time) <= within) & (F.abs(a(amount) - b(amount)) <= share * F.greatest(a(amount), b(amount)))
    return one.join(cells, [*by, "_cell", "_span"]).where(later & near).select("first", "second")
