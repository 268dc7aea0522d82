"""Row-level operators: projections, predicates, ordering and sampling.

All are narrow transformations except the sorts and samples, which are
written so that no task ever holds more than the requested rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkeda.functions.expr import ColumnLike, clean, is_float_type
from sparkeda.operators.quantiles import _join_groups, broadcast_if_small
from sparkeda.operators.ranking import positions
from sparkeda.sources.workspace import ensure_checkpoint_dir


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols)


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """``numeric``: number columns (not booleans); ``categorical``: text
    columns and columns marked categorical."""
    from sparkeda.functions.expr import numeric_columns, text_columns

    if kind == "numeric":
        return df.select(*numeric_columns(df))
    if kind == "categorical":
        return df.select(*text_columns(df))
    raise ValueError(f"unknown kind {kind!r}")


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.drop(*cols)


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename by position."""
    return df.toDF(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns; the type ``category`` keeps values and marks the column
    categorical in the schema metadata."""
    out = {}
    for name, t in types.items():
        if t == "category":
            out[name] = F.col(name).alias(name, metadata={"categorical": True})
        else:
            out[name] = F.col(name).cast(t)
    return df.withColumns(out)


def filter_rows(df: DataFrame, predicate: ColumnLike) -> DataFrame:
    """``predicate`` is a Column or a SQL boolean expression string."""
    return df.filter(predicate if isinstance(predicate, Column) else F.expr(predicate))


def _not_nan(df: DataFrame, name: str) -> Column | None:
    """``NOT isnan(c)`` for float columns, where Spark orders NaN above every
    number (so ``NaN > 0`` and ``NaN >= 0`` hold); None for other types."""
    return ~F.isnan(F.col(name)) if is_float_type(df.schema[name].dataType) else None


def _all(preds: Sequence[Column]) -> Column:
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def any_negative(df: DataFrame, cols: Sequence[str]) -> Column:
    """At least one listed column is < 0.  NULL and NaN are not negative
    (``NaN < 0`` is false), so the plain comparisons are used as they are and
    reach the Parquet scan as pushed filters.  NULL when undecided, which
    filters and counts treat as false."""
    out = F.col(cols[0]) < 0
    for c in cols[1:]:
        out = out | (F.col(c) < 0)
    return out


def all_non_negative(df: DataFrame, cols: Sequence[str]) -> Column:
    """Every listed column is present, not NaN and >= 0 (NULL or false
    otherwise; wrap in ``coalesce(..., false)`` before negating)."""
    preds = []
    for c in cols:
        preds.append(F.col(c) >= 0)
        guard = _not_nan(df, c)
        if guard is not None:
            preds.append(guard)
    return _all(preds)


def negative_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.filter(any_negative(df, cols))


def keep_non_negative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose listed columns are all present and >= 0; a NULL also drops
    the row, so this is not the complement of :func:`negative_rows`."""
    return df.filter(all_non_negative(df, cols))


def overdraft_predicate(
    df: DataFrame,
    type_col: str = "type",
    types: Sequence[str] = ("TRANSFER", "CASH_OUT"),
    amount: str = "amount",
    balance: str = "oldbalanceOrg",
) -> Column:
    """Type exactly one of ``types`` and ``amount > balance > 0``; NULL or
    NaN operands fail.  The type test and ``balance > 0`` push down to the
    scan."""
    a, b = F.col(amount), F.col(balance)
    preds = [F.col(type_col).isin(*types), b > 0, a > b]
    preds += [g for g in (_not_nan(df, amount), _not_nan(df, balance)) if g is not None]
    return _all(preds)


def overdraft_rows(df: DataFrame, **kw) -> DataFrame:
    return df.filter(overdraft_predicate(df, **kw))


def drop_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.na.drop(subset=list(cols))


def head(df: DataFrame, n: int = 5, order_by: Sequence[Column] = (), rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with their rank 1..n.

    ``orderBy().limit()`` plans as a top-k (each task keeps ``n`` rows), so
    the window afterwards sees at most ``n`` rows.
    """
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.select(F.row_number().over(w).cast("int").alias(rank), *df.columns)


def sort_key(df: DataFrame, name: str, descending: bool = False, absolute: bool = False) -> Column:
    c = clean(df, name)
    if absolute:
        c = F.abs(c)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def sort_rows(df: DataFrame, by: Sequence[str], descending: bool = False, absolute: bool = False) -> DataFrame:
    """Sort with missing values (NULL and NaN) last."""
    return df.orderBy(*[sort_key(df, c, descending, absolute) for c in by])


def ordered_positions(
    df: DataFrame, order_by: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Every row with its gap-free position in the order (see ranking)."""
    return positions(df, order_by, name)


def _row_hash_uniform(df: DataFrame, seed: int) -> Column:
    """A number in [0, 1) determined by the row's values and the seed only, so
    it does not depend on partitioning or file layout."""
    return _uniform(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]))


def _uniform(h: Column) -> Column:
    """A 64-bit hash as a number in [0, 1)."""
    return F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def _cutoff(k: int, n: int) -> float:
    """A draw threshold keeping about k + 10 sd rows of n."""
    if n <= 0:
        return 1.0
    return min(1.0, (k + 10.0 * math.sqrt(k) + 100.0) / n)


# Copies of one row are numbered in blocks of this many.
_COPY_BLOCK = 1 << 16


def _copy_draws(rows: DataFrame, seed: int) -> DataFrame:
    """(_a, _b, _u): one uniform draw for each copy of each distinct row, the
    row given by two hashes.  Only the hashes are shuffled, counted map-side."""
    block, last = F.col("_block"), F.col("_n") - 1
    blocks = rows.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_n")).select(
        "_a", "_b", "_n", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(last / _COPY_BLOCK))).alias("_block")
    )
    copies = blocks.select(
        "_a", "_b", F.explode(F.sequence(block * _COPY_BLOCK, F.least(last, (block + 1) * _COPY_BLOCK - 1))).alias("_copy")
    )
    return copies.select("_a", "_b", _uniform(F.xxhash64(F.lit(seed), "_a", "_b", "_copy")).alias("_u"))


def sample_n(df: DataFrame, n: int = 100_000, seed: int = 42) -> DataFrame:
    """Repeatable simple random sample of exactly ``min(n, rows)`` rows
    without replacement.

    Each row gets a uniform draw hashed from its values, the seed and, among
    exact copies, its number; the ``n`` smallest draws win.  Draws above a
    cutoff a little above ``n/N`` are dropped before the top-``n`` selection,
    so the final sort sees about ``n`` draws however large the table is.
    """
    total = df.count()
    if total <= n:
        return df
    # Hashes skip nulls, so where they are is hashed as well.
    gaps = F.array(*[F.col(c).isNull() for c in df.columns])
    rows = df.withColumns({name: F.xxhash64(F.lit(name), gaps, *df.columns) for name in ("_a", "_b")})
    ensure_checkpoint_dir(df.sparkSession)
    cut = _cutoff(n, total)
    below = lambda: _copy_draws(rows, seed).where(F.col("_u") < cut).checkpoint(eager=True)
    draws = below()
    while cut < 1.0 and draws.count() < n:
        cut = min(1.0, 2 * cut)
        draws = below()
    chosen = draws.orderBy("_u", "_a", "_b").limit(n).groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_times"))
    found = rows.join(broadcast_if_small(chosen), ["_a", "_b"]).dropDuplicates(["_a", "_b"])
    return found.select(*df.columns, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_times"))).alias("_copy")).drop("_copy")


def sample_per_group(df: DataFrame, by: Sequence[str], per_group: int, seed: int = 42) -> DataFrame:
    """Up to ``per_group`` rows of each group (exactly ``min(per_group, size)``),
    drawn without replacement with a row-hash draw; a group's rows above a
    per-group cutoff are dropped before ranking, so each ranking window holds
    about ``per_group`` rows."""
    by = list(by)
    u = _row_hash_uniform(df, seed)
    sizes = broadcast_if_small(df.groupBy(*by).agg(F.count(F.lit(1)).alias("_size")))
    k = per_group
    cut = F.least(F.lit(1.0), (F.lit(k + 10.0 * math.sqrt(k) + 100.0)) / F.col("_size"))
    tagged = _join_groups(df.withColumn("_u", u), sizes.withColumn("_cut", cut), by)
    wider = 1
    while True:
        cand = tagged.where(F.col("_u") < wider * F.col("_cut"))
        got = cand.groupBy(*by).agg(F.count(F.lit(1)).alias("_got"))
        enough = F.coalesce(F.col("_got"), F.lit(0)) >= F.least(F.col("_size"), F.lit(k))
        if _join_groups(sizes, got, by, "left").where(~enough).isEmpty():
            break
        # Too few draws under a cutoff: about a 10-sigma event.
        wider *= 2
    w = Window.partitionBy(*by).orderBy("_u", *df.columns)
    return cand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).select(*df.columns)


def expand_features(df: DataFrame, array_col: str, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Split an array column into named double columns; missing elements are
    NULL and extra elements are ignored."""
    arr = F.col(array_col)
    return df.select(
        *[F.col(c) for c in keep],
        *[F.get(arr, i).cast("double").alias(n) for i, n in enumerate(names)],
    )

