"""The tables behind distribution charts, computed over the whole table:
equal-width histograms (own or shared edges, automatic bin counts),
density histograms, Gaussian kernel density curves, box-plot statistics and
two-dimensional pair grids.

Inputs are long tables ``(group keys..., x)`` with NULLs allowed (they are
skipped).  Edges need the range first, so each histogram is a small
statistics aggregate, broadcast back (one row per group) to bin every row,
then a grouped count joined to the full grid of bins so empty bins show 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkeda.functions.bins import bin_index, edge, widened_range, with_bin
from sparkeda.functions.expr import clean_double, count_where, with_one_row
from sparkeda.operators.quantiles import _join_groups, broadcast_if_small, quantiles_by

_SQRT_2PI = math.sqrt(2.0 * math.pi)
# Beyond 40 bandwidths exp(-z^2/2) underflows to exactly 0.0 in doubles, so
# skipping those grid points changes no bit of the result.
_KERNEL_REACH = 40.0
# Values are summed up in cells of h / 16.  There 16 terms of each kernel's series leave
# out less than 1e-10 of it, even at the far end of its reach.
_CELLS = 16
_TERMS = 16


def _grid(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every bin 0.._k-1 of every row of ``edges`` with its lo and hi."""
    b = F.col("_bin")
    return edges.select(*keys, "_first", "_last", "_k", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("_bin")).select(
        *keys,
        b.cast("int").alias("bin"),
        edge(b, F.col("_first"), F.col("_last"), F.col("_k")).alias("lo"),
        edge(b + 1, F.col("_first"), F.col("_last"), F.col("_k")).alias("hi"),
    )


def _bin_counts(
    long: DataFrame, edges: DataFrame, groups: DataFrame, by: Sequence[str], edge_keys: Sequence[str], value: str = "x"
) -> DataFrame:
    """Counts per (by, bin) over the full grid.  ``edges`` holds
    ``edge_keys + [_first, _last, _k]``; ``groups`` lists the ``by`` groups
    to report (with their ``edge_keys``)."""
    by, edge_keys = list(by), list(edge_keys)
    if edge_keys:
        edges = broadcast_if_small(edges)
    tagged = _join_groups(long.where(F.col(value).isNotNull()), edges, edge_keys).where(F.col(value).between(F.col("_first"), F.col("_last")))
    tagged = with_bin(tagged, "bin", F.col(value), F.col("_first"), F.col("_last"), F.col("_k"))
    counts = tagged.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    full = _grid(_join_groups(groups, edges, edge_keys), by) if edge_keys != by else _grid(edges, by)
    out = _join_groups(full, counts, [*by, "bin"], "left")
    return out.withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint"))


def range_stats(long: DataFrame, by: Sequence[str], value: str = "x") -> DataFrame:
    x = F.col(value)
    return long.groupBy(*by).agg(F.min(x).alias("_min"), F.max(x).alias("_max"), F.count(x).alias("_n"))


def _edges_from(stats: DataFrame, k: Column | int) -> DataFrame:
    first, last = widened_range(F.col("_min"), F.col("_max"))
    kk = F.lit(k) if isinstance(k, int) else k
    return stats.where(F.col("_n") > 0).withColumns({"_first": first, "_last": last, "_k": kk.cast("int")})


def histogram(long: DataFrame, bins: int, by: Sequence[str] = (), value: str = "x") -> DataFrame:
    """Equal-width histogram per group on the group's own [min, max]:
    (by..., bin, lo, hi, count), empty bins included; groups without values
    have no rows."""
    by = list(by)
    edges = _edges_from(range_stats(long, by, value), bins).select(*by, "_first", "_last", "_k")
    return _bin_counts(long, edges, edges, by, by, value)


def histogram_auto(long: DataFrame, by: Sequence[str] = (), value: str = "x") -> DataFrame:
    """Histogram with NumPy's automatic bin count per group: width is the
    smaller of the Sturges and Freedman-Diaconis widths (Sturges alone when
    the IQR is 0), bins = ceil(range / width), 1 for a constant group."""
    by = list(by)
    st = quantiles_by(
        long, value, [0.25, 0.75], ["_q1", "_q3"], by=by,
        extra=[F.min("_x").alias("_min"), F.max("_x").alias("_max"), F.count("_x").alias("_n")],
    )
    n = F.col("_n").cast("double")
    rng = F.col("_max") - F.col("_min")
    sturges = rng / (F.log2(n) + 1.0)
    fd = 2.0 * (F.col("_q3") - F.col("_q1")) * F.pow(n, -1.0 / 3.0)
    width = F.when(fd > 0, F.least(sturges, fd)).otherwise(sturges)
    k = F.when(rng == 0, F.lit(1)).otherwise(F.ceil(rng / width)).cast("int")
    edges = _edges_from(st, k).select(*by, "_first", "_last", "_k")
    out = _bin_counts(long, edges, edges, by, by, value)
    return _join_groups(out, edges.select(*by, F.col("_k").alias("bins")), by)


def with_density(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """A stored histogram with the density of each bin; each group has area 1."""
    totals = histogram.groupBy(*by).agg(F.sum("count").alias("_total"))
    out = _join_groups(histogram, F.broadcast(totals) if by else totals, by)  # one row for each histogram
    return out.withColumn("density", F.col("count") / (F.col("_total") * (F.col("hi") - F.col("lo")))).drop("_total")


def density_by(long: DataFrame, cls: str, bins: int, value: str = "x") -> DataFrame:
    """Shared edges over all values; per class the count of each bin and
    density = count / (class_n * width), so each class has area 1."""
    edges = _edges_from(range_stats(long, [], value), bins).select("_first", "_last", "_k")
    classes = long.where(F.col(value).isNotNull()).groupBy(cls).agg(F.count(F.lit(1)).alias("_class_n"))
    out = _bin_counts(long, edges, classes.select(cls), [cls], [], value)
    out = _join_groups(out, classes, [cls])
    return out.withColumn("density", F.col("count") / (F.col("_class_n") * (F.col("hi") - F.col("lo")))).drop("_class_n")


def kde(
    long: DataFrame,
    by: Sequence[str] = (),
    points: int = 200,
    grid_by: Sequence[str] | None = None,
    pad: float = 0.0,
    value: str = "x",
) -> DataFrame:
    """Gaussian KDE with Scott's bandwidth ``h = s * n^(-1/5)`` per group of
    ``by`` (s the sample standard deviation).  The grid has ``points`` evenly
    spaced values from the minimum to the maximum of ``grid_by`` (default: the
    group itself), widened by ``pad * h``.  density(g) = sum exp(-z^2/2) /
    (n h sqrt(2 pi)) with z = (g - x) / h.  Kernels are expanded in a series around
    the middle of small cells (the fast Gauss transform), so one scan adds up a few
    sums for each cell, and only cells visit the grid points within 40 bandwidths (all
    others add exactly 0).  The result is within 1e-10 of the plain sum, relative to it.
    Groups with n < 2 or h = 0 give no rows.

    Returns (by..., point, x, density, _n)."""
    by = list(by)
    grid_by = by if grid_by is None else list(grid_by)
    x = F.col(value)
    bw = long.groupBy(*by).agg(F.count(x).alias("_n"), F.stddev_samp(x).alias("_s"), F.min(x).alias("_min"), F.max(x).alias("_max"))
    bw = bw.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2))
    bw = bw.where((F.col("_n") >= 2) & (F.col("_h") > 0))
    if grid_by == by:
        params = bw.withColumns({"_g0": F.col("_min") - pad * F.col("_h"), "_g1": F.col("_max") + pad * F.col("_h")})
    else:
        g = long.groupBy(*grid_by).agg(F.min(x).alias("_g0"), F.max(x).alias("_g1"))
        params = _join_groups(bw, g, grid_by)
    k = points - 1
    params = params.select(*by, "_n", "_h", "_g0", "_g1").withColumn("_step", (F.col("_g1") - F.col("_g0")) / k)
    rows = _join_groups(long.where(x.isNotNull()).select(*by, x.alias("_v")), broadcast_if_small(params) if by else params, by)
    # Distances are counted in bandwidths.
    cell = F.floor((F.col("_v") - F.col("_g0")) / F.col("_h") * _CELLS)
    centre = F.col("_g0") + (F.col("_cell") + 0.5) * F.col("_h") / _CELLS
    rows = rows.withColumn("_cell", cell).withColumn("_d", (F.col("_v") - centre) / F.col("_h"))
    terms = [F.sum(F.exp(F.col("_d") * F.col("_d") / -2) * F.pow("_d", F.lit(i)) / math.factorial(i)).alias(f"_t{i}") for i in range(_TERMS)]
    cells = rows.groupBy(*by, "_h", "_g0", "_g1", "_step", "_cell").agg(*terms).withColumn("_v", centre)
    reach = _KERNEL_REACH * F.col("_h")
    lo_i = F.greatest(F.lit(0), F.ceil((F.col("_v") - reach - F.col("_g0")) / F.col("_step")).cast("int"))
    hi_i = F.least(F.lit(k), F.floor((F.col("_v") + reach - F.col("_g0")) / F.col("_step")).cast("int"))
    span = F.when(F.col("_step") > 0, F.when(lo_i <= hi_i, F.sequence(lo_i, hi_i))).otherwise(F.sequence(F.lit(0), F.lit(k)))
    pts = cells.withColumn("point", F.explode(span))
    pts = pts.withColumn("_z", (edge(F.col("point"), F.col("_g0"), F.col("_g1"), k) - F.col("_v")) / F.col("_h"))
    series = reduce(lambda total, i: total * F.col("_z") + F.col(f"_t{i}"), reversed(range(_TERMS)), F.lit(0.0))
    sums = pts.groupBy(*by, "point").agg(F.sum(F.exp(F.col("_z") * F.col("_z") / -2) * series).alias("_sum"))
    grid = params.select(*by, "_n", "_h", "_g0", "_g1", F.explode(F.sequence(F.lit(0), F.lit(k))).alias("point"))
    out = _join_groups(grid, sums, [*by, "point"], "left")
    dens = F.coalesce(F.col("_sum"), F.lit(0.0)) / (F.col("_n") * F.col("_h") * _SQRT_2PI)
    return out.select(
        *by, F.col("point").cast("int").alias("point"), edge(F.col("point"), F.col("_g0"), F.col("_g1"), k).alias("x"),
        dens.alias("density"), "_n",
    )


def binned_kde(long: DataFrame, points: int = 200, resolution: float = 20.0, value: str = "x") -> DataFrame:
    """KDE (ungrouped) from a linear binning of the values on a grid of step
    ``h / resolution``.  One scan builds the bin weights (a grouped sum with
    map-side combining, at most range/step rows); the kernel sums then run
    over bins instead of rows.  Linear binning errs by at most about
    0.12 * (step/h)^2 of the density's maximum, 0.03 % at the default.

    Returns (point, x, density)."""
    x = F.col(value)
    st = long.agg(F.count(x).alias("_n"), F.stddev_samp(x).alias("_s"), F.min(x).alias("_g0"), F.max(x).alias("_g1"))
    st = st.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2)).where(
        (F.col("_n") >= 2) & (F.col("_h") > 0)
    )
    st = st.withColumn("_d", F.col("_h") / resolution)
    rows = long.where(x.isNotNull()).transform(with_one_row, st)
    pos = (x - F.col("_g0")) / F.col("_d")
    j = F.floor(pos).cast("long")
    frac = pos - j
    spread = F.array(F.struct(j.alias("j"), (1.0 - frac).alias("w")), F.struct((j + 1).alias("j"), frac.alias("w")))
    weights = rows.select(F.inline(spread)).groupBy("j").agg(F.sum("w").alias("w"))
    binned = weights.where(F.col("w") > 0).transform(with_one_row, st).withColumn("_v", F.col("_g0") + F.col("j") * F.col("_d"))
    k = points - 1
    binned = binned.withColumn("_step", (F.col("_g1") - F.col("_g0")) / k)
    reach = _KERNEL_REACH * F.col("_h")
    lo_i = F.greatest(F.lit(0), F.ceil((F.col("_v") - reach - F.col("_g0")) / F.col("_step")).cast("int"))
    hi_i = F.least(F.lit(k), F.floor((F.col("_v") + reach - F.col("_g0")) / F.col("_step")).cast("int"))
    pts = binned.select("w", "_v", "_h", "_g0", "_g1", F.explode(F.when(lo_i <= hi_i, F.sequence(lo_i, hi_i))).alias("point"))
    z = (edge(F.col("point"), F.col("_g0"), F.col("_g1"), k) - F.col("_v")) / F.col("_h")
    sums = pts.groupBy("point").agg(F.sum(F.col("w") * F.exp(-0.5 * z * z)).alias("_sum"))
    grid = st.select("_n", "_h", "_g0", "_g1", F.explode(F.sequence(F.lit(0), F.lit(k))).alias("point"))
    out = grid.join(sums, "point", "left")
    dens = F.coalesce(F.col("_sum"), F.lit(0.0)) / (F.col("_n") * F.col("_h") * _SQRT_2PI)
    return out.select(
        F.col("point").cast("int").alias("point"), edge(F.col("point"), F.col("_g0"), F.col("_g1"), k).alias("x"), dens.alias("density")
    )


def box_stats(long: DataFrame, by: Sequence[str], k: float = 1.5, value: str = "x") -> DataFrame:
    """n, quartiles, fences, whiskers at the furthest observed values inside
    the fences, and the number of values beyond them, per group."""
    by = list(by)
    q = quantiles_by(
        long, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"], by=by, extra=[F.count("_x").alias("n")]
    )
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumns({"lower": F.col("q1") - k * iqr, "upper": F.col("q3") + k * iqr})
    if by:
        q = broadcast_if_small(q)
    j = _join_groups(long.where(F.col(value).isNotNull()), q.select(*by, "lower", "upper"), by)
    x = F.col(value)
    w = j.groupBy(*by).agg(
        F.min(F.when(x >= F.col("lower"), x)).alias("whisker_low"),
        F.max(F.when(x <= F.col("upper"), x)).alias("whisker_high"),
        count_where((x < F.col("lower")) | (x > F.col("upper"))).alias("outliers"),
    )
    out = _join_groups(q, w, by, "left")
    return out.select(
        *by, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "lower", "upper",
        "whisker_low", "whisker_high", F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"),
    )


def pair_grid(df: DataFrame, cols: Sequence[str], by: str, bins: int = 20) -> DataFrame:
    """2-D bin counts for every unordered pair of ``cols`` per class: each
    variable has ``bins`` equal bins on its overall range (all values in bin
    0 for a constant variable); only non-empty cells appear."""
    xs = {c: clean_double(df, c) for c in cols}
    st = df.agg(*[a for c in cols for a in (F.min(xs[c]).alias(f"{c}__lo"), F.max(xs[c]).alias(f"{c}__hi"))])
    j = df.transform(with_one_row, st)
    bin_of = {}
    for i, c in enumerate(cols):
        lo, hi = F.col(f"{c}__lo"), F.col(f"{c}__hi")
        bin_of[f"_b{i}"] = F.when(lo == hi, F.when(xs[c].isNotNull(), F.lit(0))).otherwise(bin_index(xs[c], lo, hi, bins))
    # Each variable's bin is computed once per row, before the pairs refer to
    # it, so the generated code stays small however many pairs there are.
    binned = j.select(F.col(by), *[v.alias(k) for k, v in bin_of.items()])
    pairs = [
        F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), F.col(f"_b{i}").alias("bin_a"), F.col(f"_b{k}").alias("bin_b"))
        for i, a in enumerate(cols)
        for k, b in enumerate(cols)
        if k > i
    ]
    cells = binned.select(F.col(by), F.inline(F.array(*pairs))).where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
    out = cells.groupBy("var_a", "var_b", by, "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("count"))
    return out.select("var_a", "var_b", by, F.col("bin_a").cast("int"), F.col("bin_b").cast("int"), "count")
