"""Exact quantiles (linear interpolation between order statistics) at any size.

For quantile ``p`` of ``n`` values the position is ``h = (n - 1) p`` and the
result is ``(ceil(h) - h) v[floor(h)] + (h - floor(h)) v[ceil(h)]``, the rule
behind pandas' ``quantile``/``median`` and Spark's ``percentile``.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which is fine for small groups and fatal for a group holding a third
of a 100 TB table.  So :func:`quantiles_by` first measures the largest group:

* every group has at most ``max_exact`` values: one ``percentile`` aggregate;
* otherwise the order statistics are bracketed.  A mergeable sketch
  (``percentile_approx``, partial aggregation on the map side) proposes a
  value range around each wanted position; one counting pass checks that the
  range really contains the position and how many values fall below and
  inside it; ranges still holding more than ``max_exact`` values are narrowed
  again with a sketch over just their values.  Only the final, bounded ranges
  are sorted, one task per (group, quantile).  Every pass is a scan with
  map-side aggregation; no pass shuffles raw rows of a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkeda.functions.expr import ColumnLike, col, count_where, with_one_row
from sparkeda.sources.workspace import ensure_checkpoint_dir

DEFAULT_MAX_EXACT = 500_000
DEFAULT_ACCURACY = 10_000
_GRID = 1_000


def _join_groups(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on the group columns, NULL matching NULL (a NULL key is a group)."""
    if not by:
        return left.transform(with_one_row, right)  # right has exactly one row
    renamed = right.select(
        *[F.col(b).alias(f"_k_{b}") for b in by],
        *[F.col(c) for c in right.columns if c not in by],
    )
    cond = [left[b].eqNullSafe(renamed[f"_k_{b}"]) for b in by]
    return left.join(renamed, cond, how).drop(*[f"_k_{b}" for b in by])


# Per-group statistics up to this size, written out as text, are broadcast to
# the rows they summarize.
BROADCAST_MAX_BYTES = 32 << 20


def broadcast_if_small(stats: DataFrame, max_bytes: int | None = None, stored: bool = False) -> DataFrame:
    """A per-group statistics table, ready to be joined back to the rows it
    summarizes.  The table is stored in the shared checkpoint folder (unless
    ``stored`` says it already is) and its size is measured.  Up to
    ``max_bytes`` (default :data:`BROADCAST_MAX_BYTES`) it is marked for
    broadcast, so the rows are neither shuffled nor gathered by group key,
    however few the groups are and however large one of them is.  A larger
    table is returned as stored, for a shuffle join over its many keys."""
    if not stored:
        ensure_checkpoint_dir(stats.sparkSession)
        stats = stats.checkpoint(eager=True)
    limit = BROADCAST_MAX_BYTES if max_bytes is None else max_bytes
    size = stats.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(stats) if size <= limit else stats


def quantiles_by(
    df: DataFrame,
    value: ColumnLike,
    probs: Sequence[float],
    names: Sequence[str],
    by: Sequence[str] = (),
    *,
    max_exact: int = DEFAULT_MAX_EXACT,
    accuracy: int = DEFAULT_ACCURACY,
    extra: Sequence = (),
) -> DataFrame:
    """Exact quantiles of ``value`` (NULLs skipped) per group of ``by``.

    Returns one row per group with at least one value (one row in total when
    ``by`` is empty, NULL quantiles if there are no values) and one double
    column per name in ``names``.  ``extra`` are more aggregate columns over
    the value, written against ``F.col("_x")``; on the common path they are
    computed in the same pass as the quantiles.
    """
    by = list(by)
    base = df.select(*[F.col(b) for b in by], col(value).cast("double").alias("_x")).where(
        F.col("_x").isNotNull()
    )
    largest = base.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
    if largest <= max_exact:
        agg = base.groupBy(*by).agg(F.percentile("_x", list(probs)).alias("_q"), *extra)
        extra_names = [c for c in agg.columns if c not in by and c != "_q"]
        return agg.select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], *extra_names)
    out = _bracketed(base, by, list(probs), list(names), max_exact, accuracy)
    if extra:
        more = base.groupBy(*by).agg(*extra)
        out = _join_groups(more, out, by, "left") if by else more.transform(with_one_row, out)
    return out


def median_by(df: DataFrame, value: ColumnLike, name: str, by: Sequence[str] = (), **kw) -> DataFrame:
    return quantiles_by(df, value, [0.5], [name], by, **kw)


def _bracketed(
    base: DataFrame,
    by: list[str],
    probs: list[float],
    names: list[str],
    max_exact: int,
    accuracy: int,
) -> DataFrame:
    ensure_checkpoint_dir(base.sparkSession)
    k = len(probs)
    margin = 3.0 / accuracy
    lows = [max(0.0, p - margin) for p in probs]
    highs = [min(1.0, p + margin) for p in probs]
    stats = base.groupBy(*by).agg(
        F.count("_x").alias("_n"),
        F.min("_x").alias("_lo"),
        F.max("_x").alias("_hi"),
        F.percentile_approx("_x", lows + highs, accuracy).alias("_sk"),
    )
    small = F.col("_n") <= max_exact
    bracket_exprs = {}
    for i, p in enumerate(probs):
        bracket_exprs[f"_pos{i}"] = (F.col("_n") - 1).cast("double") * F.lit(p)
        bracket_exprs[f"_a{i}"] = (
            F.col("_lo") if lows[i] <= 0 else F.when(small, F.col("_lo")).otherwise(F.col("_sk")[i])
        )
        bracket_exprs[f"_b{i}"] = (
            F.col("_hi") if highs[i] >= 1 else F.when(small, F.col("_hi")).otherwise(F.col("_sk")[k + i])
        )
    brackets = stats.withColumns(bracket_exprs).drop("_sk").checkpoint(eager=True)

    previous = None
    while True:
        # Stored: the check below and the next narrowing or pick both read it.
        counted = _count_brackets(base, brackets, by, k).checkpoint(eager=True)
        ok = [
            (F.col(f"_below{i}") <= F.floor(f"_pos{i}"))
            & (F.col(f"_below{i}") + F.col(f"_in{i}") >= F.ceil(f"_pos{i}") + 1)
            for i in range(k)
        ]
        summary = counted.agg(
            F.sum(sum((F.when(~c, 1).otherwise(0) for c in ok), F.lit(0))).alias("bad"),
            # A range whose ends are equal is already resolved, however many
            # values it holds (one value repeated across a hot group).
            F.sum(
                sum(
                    (
                        F.when((F.col(f"_a{i}") < F.col(f"_b{i}")) & (F.col(f"_in{i}") > max_exact), F.col(f"_in{i}")).otherwise(0)
                        for i in range(k)
                    ),
                    F.lit(0),
                )
            ).alias("wide"),
        ).first()
        if (summary["bad"] or 0) > 0:
            # A sketch range missed its position: fall back to the whole range.
            brackets = counted.withColumns(
                {
                    **{f"_a{i}": F.when(ok[i], F.col(f"_a{i}")).otherwise(F.col("_lo")) for i in range(k)},
                    **{f"_b{i}": F.when(ok[i], F.col(f"_b{i}")).otherwise(F.col("_hi")) for i in range(k)},
                }
            ).select(brackets.columns).checkpoint(eager=True)
            previous = None
            continue
        # Values in ranges that don't fit yet.  Stop when there are none, or
        # when a sketch can split none of the ranges further (few distinct
        # values with heavy ties; the pick counts by value).
        wide = summary["wide"] or 0
        if not wide or (previous is not None and wide >= previous):
            return _pick(base, counted, by, k, names)
        previous = wide
        brackets = _narrow(base, counted, by, k, max_exact, accuracy).checkpoint(eager=True)


def _count_brackets(base: DataFrame, brackets: DataFrame, by: list[str], k: int) -> DataFrame:
    joined = _join_groups(base, broadcast_if_small(brackets, stored=True), by)
    aggs = []
    for i in range(k):
        x, a, b = F.col("_x"), F.col(f"_a{i}"), F.col(f"_b{i}")
        aggs += [count_where(x < a).alias(f"_below{i}"), count_where((x >= a) & (x <= b)).alias(f"_in{i}")]
    counts = joined.groupBy(*by).agg(*aggs)
    return _join_groups(counts, brackets, by) if by else counts.transform(with_one_row, brackets)


def _narrow(base: DataFrame, counted: DataFrame, by: list[str], k: int, max_exact: int, accuracy: int) -> DataFrame:
    """Shrink ranges holding more than ``max_exact`` values using a sketch of
    only the values inside each range."""
    grid = [j / _GRID for j in range(_GRID + 1)]
    joined = _join_groups(base, broadcast_if_small(counted, stored=True), by)
    sketches = joined.groupBy(*by).agg(
        *[
            F.percentile_approx(
                F.when((F.col("_x") >= F.col(f"_a{i}")) & (F.col("_x") <= F.col(f"_b{i}")), F.col("_x")),
                grid,
                accuracy,
            ).alias(f"_g{i}")
            for i in range(k)
        ]
    )
    merged = _join_groups(sketches, counted, by) if by else sketches.transform(with_one_row, counted)
    exprs = {}
    for i in range(k):
        inside = F.col(f"_in{i}").cast("double")
        t_lo = F.floor(f"_pos{i}") - F.col(f"_below{i}")
        t_hi = F.ceil(f"_pos{i}") - F.col(f"_below{i}")
        slack = 2.0 * _GRID / accuracy + 1
        j_a = F.floor(t_lo / inside * _GRID - slack).cast("int")
        j_b = F.ceil((t_hi + 1) / inside * _GRID + slack).cast("int")
        wide = (F.col(f"_in{i}") > max_exact) & (F.col(f"_a{i}") < F.col(f"_b{i}"))
        exprs[f"_a{i}"] = F.when(wide & (j_a > 0), F.col(f"_g{i}")[j_a]).otherwise(F.col(f"_a{i}"))
        exprs[f"_b{i}"] = F.when(wide & (j_b < _GRID), F.col(f"_g{i}")[j_b]).otherwise(F.col(f"_b{i}"))
    keep = [*by, "_n", "_lo", "_hi"] + [c for i in range(k) for c in (f"_pos{i}", f"_a{i}", f"_b{i}")]
    return merged.withColumns(exprs).select(*keep)


def _pick(base: DataFrame, counted: DataFrame, by: list[str], k: int, names: list[str]) -> DataFrame:
    """Sort only the values inside each verified range and interpolate."""
    joined = _join_groups(base, broadcast_if_small(counted, stored=True), by)
    entries = F.array(
        *[
            F.when(
                (F.col(f"_a{i}") < F.col(f"_b{i}"))
                & (F.col("_x") >= F.col(f"_a{i}"))
                & (F.col("_x") <= F.col(f"_b{i}")),
                F.struct(
                    F.lit(i).alias("_i"),
                    F.col("_x").alias("_v"),
                    F.col(f"_below{i}").alias("_below"),
                    F.col(f"_pos{i}").alias("_pos"),
                ),
            )
            for i in range(k)
        ]
    )
    rows = joined.select(*by, F.inline(F.filter(entries, lambda e: e.isNotNull())))
    # Count each distinct value first (map-side), so a sort window holds one
    # row per distinct value in the range, never the copies of a hot value.
    counts = rows.groupBy(*by, "_i", "_v").agg(
        F.count(F.lit(1)).alias("_c"), F.first("_below").alias("_below"), F.first("_pos").alias("_pos")
    )
    w = Window.partitionBy(*by, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_end", F.sum("_c").over(w) + F.col("_below"))
    lo_r, hi_r = F.floor("_pos"), F.ceil("_pos")
    start = F.col("_end") - F.col("_c")

    def covers(r):
        return (start <= r) & (r < F.col("_end"))

    per = ranked.where(covers(lo_r) | covers(hi_r)).groupBy(*by, "_i").agg(
        F.first("_pos").alias("_pos"),
        F.min(F.when(covers(lo_r), F.col("_v"))).alias("_vl"),
        F.min(F.when(covers(hi_r), F.col("_v"))).alias("_vh"),
    )
    pos = F.col("_pos")
    q = F.when(F.col("_vl") == F.col("_vh"), F.col("_vl")).otherwise(
        (F.ceil(pos) - pos) * F.col("_vl") + (pos - F.floor(pos)) * F.col("_vh")
    )
    picked = per.withColumn("_q", q).groupBy(*by).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(f"_p{i}") for i in range(k)]
    )
    resolved = counted.select(
        *by, *[F.when(F.col(f"_a{i}") == F.col(f"_b{i}"), F.col(f"_a{i}")).alias(f"_e{i}") for i in range(k)]
    )
    if by:
        both = _join_groups(resolved, picked, by, "left")
    else:
        both = resolved.transform(with_one_row, picked)
    return both.select(*by, *[F.coalesce(f"_e{i}", f"_p{i}").alias(n) for i, n in enumerate(names)])


def approx_quantiles_by(
    df: DataFrame,
    value: ColumnLike,
    probs: Sequence[float],
    names: Sequence[str],
    by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """One-pass quantiles whose rank is within ``n / accuracy`` of the target;
    each result is one of the observed values."""
    by = list(by)
    x = col(value).cast("double")
    agg = df.groupBy(*by).agg(F.percentile_approx(x, list(probs), accuracy).alias("_q"))
    return agg.select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
