"""Gap-free positions in a total order, computed without a single-task window.

``row_number()`` over a window with no partition (or partitioned by a key
that holds most rows) pulls every row into one task.  Here the global sort
is range-partitioned across the cluster, each row gets
``monotonically_increasing_id()`` (partition index in the high bits, row
index within the partition in the low bits), and the sorted, id-tagged rows
are checkpointed to the shared folder so the ids cannot change on
recomputation.  Per-partition row counts, one small row per partition, give
each partition its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkeda.operators.quantiles import broadcast_if_small
from sparkeda.sources.workspace import ensure_checkpoint_dir

_LOW_BITS = 33


def positions(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str = "position",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: 1, 2, 3 ... in ``order_by`` order, restarting for each
    group of ``within`` when given.  Rows equal in every sort key get
    consecutive positions in an unspecified order."""
    ensure_checkpoint_dir(df.sparkSession)
    within = list(within)
    ordered = df.orderBy(*[F.col(c).asc_nulls_first() for c in within], *order_by)
    frozen = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)

    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    sizes = frozen.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sort, so this window is small by construction.
    offsets = sizes.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    out = (
        frozen.join(F.broadcast(offsets), part == F.col("_pid"))
        .withColumn(name, F.col("_off") + local + 1)
        .drop("_pid", "_off")
    )
    if within:
        first = out.groupBy(*within).agg(F.min(name).alias("_first"))
        # Broadcast where it fits, so that a large group's rows stay where they are.
        first = broadcast_if_small(first.select(*[F.col(c).alias(f"_w_{c}") for c in within], "_first"))
        cond = [out[c].eqNullSafe(first[f"_w_{c}"]) for c in within]
        out = (
            out.join(first, cond)
            .withColumn(name, F.col(name) - F.col("_first") + 1)
            .drop("_first", *[f"_w_{c}" for c in within])
        )
    return out.drop("_mid")


def small_rank(order_by: Sequence[Column], within: Sequence[str] = ()) -> Column:
    """``row_number()`` for tables bounded by construction (one row per column
    or per listed value), where a window in one task is cheap."""
    w = Window.partitionBy(*within).orderBy(*order_by) if within else Window.orderBy(*order_by)
    return F.row_number().over(w)
