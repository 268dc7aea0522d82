"""Equal-width bins with NumPy ``histogram`` semantics.

Edges are ``edge(i) = i * ((hi - lo) / k) + lo`` for i < k and ``edge(k) = hi``;
bins are ``[edge(i), edge(i+1))`` with the last one closed.  A constant range
is widened to ``[lo - 0.5, hi + 0.5]``.  The index is first estimated by
scaling and then corrected by one step against the exact edges, so values
that land on an edge go to the same bin NumPy picks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def widened_range(lo: Column, hi: Column) -> tuple[Column, Column]:
    """(first_edge, last_edge): [lo, hi], or [lo - 0.5, hi + 0.5] if lo = hi."""
    same = lo == hi
    return (
        F.when(same, lo - 0.5).otherwise(lo),
        F.when(same, hi + 0.5).otherwise(hi),
    )


def edge(i: Column, first: Column, last: Column, k: Column | int) -> Column:
    """Left edge of bin i (i may equal k, giving ``last``)."""
    k = F.lit(k) if isinstance(k, int) else k
    step = (last - first) / k.cast("double")
    return F.when(i >= k, last).otherwise(i.cast("double") * step + first)


def bin_index(x: Column, first: Column, last: Column, k: Column | int) -> Column:
    """Bin of x in 0..k-1, or NULL when x is NULL or outside [first, last]."""
    k = F.lit(k) if isinstance(k, int) else k
    guess = F.floor(F.try_divide(x - first, last - first) * k.cast("double")).cast("int")
    i0 = F.least(guess, (k - 1).cast("int"))
    down = F.when(x < edge(i0, first, last, k), i0 - 1).otherwise(i0)
    up = F.when(
        (down < k - 1) & (x >= edge(down + 1, first, last, k)), down + 1
    ).otherwise(down)
    return F.when((x >= first) & (x <= last), up)


def with_bin(df: DataFrame, name: str, x: Column, first: Column, last: Column, k: Column) -> DataFrame:
    """``df`` with :func:`bin_index` as a column, for tables with many rows.  Each step is a
    column of its own, so that a row computes it once and not wherever it is used."""
    guess, down = F.col("_guess"), F.col("_down")
    return (
        df.withColumn("_guess", F.least(F.floor(F.try_divide(x - first, last - first) * k.cast("double")).cast("int"), (k - 1).cast("int")))
        .withColumn("_down", F.when(x < edge(guess, first, last, k), guess - 1).otherwise(guess))
        .withColumn(name, F.when((x >= first) & (x <= last), F.when((down < k - 1) & (x >= edge(down + 1, first, last, k)), down + 1).otherwise(down)))
        .drop("_guess", "_down")
    )
