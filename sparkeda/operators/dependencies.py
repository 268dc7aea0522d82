"""Columns that other columns determine."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkeda.functions.expr import clean, is_float_type
from sparkeda.sources.workspace import ensure_checkpoint_dir


def determined_columns(df: DataFrame, columns: Sequence[str], most: int = 2) -> DataFrame:
    """Every column with the smallest sets of at most ``most`` other columns that
    determine it: no two rows agree on the set and differ in the column.

    Returns column, determined_by (the set in the order of ``columns``; empty for a
    constant column) and combinations (of the set's values in the table).  Missing values equal each
    other.  Values are compared by 64-bit hashes.  Each size of set takes one pass over the
    distinct rows, which checks all sets together; the driver holds one row for each set.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Adding zero makes both zeros one value.
    values = [clean(df, c) + F.lit(0.0) if is_float_type(df.schema[c].dataType) else F.col(c) for c in columns]
    places = range(len(columns))
    rows = df.select(*[F.xxhash64(v).alias(f"v{i}") for i, v in enumerate(values)]).distinct().checkpoint(eager=True)
    found: list[tuple[int, tuple[int, ...], int]] = []
    for size in range(most + 1):
        smaller = {(column, held) for column, held, _ in found}
        open_sets = {
            held: [c for c in places if c not in held and not any((c, part) in smaller for n in range(size) for part in combinations(held, n))]
            for held in combinations(places, size)
        }
        sets = [held for held, left in open_sets.items() if left]
        if not sets:
            break
        keys = [f"k{i}" for i in range(size)]
        entries = F.array(*[F.struct(F.lit(n).alias("set"), *[F.col(f"v{i}").alias(k) for i, k in zip(held, keys)]) for n, held in enumerate(sets)])
        ends = [end(f"v{i}").alias(f"{name}{i}") for i in places for name, end in (("low", F.min), ("high", F.max))]
        groups = rows.select("*", F.inline(entries)).groupBy("set", *keys).agg(*ends)
        for row in groups.groupBy("set").agg(F.count(F.lit(1)).alias("n"), *[F.bool_and(F.col(f"low{i}") == F.col(f"high{i}")).alias(f"v{i}") for i in places]).collect():
            found += [(c, sets[row.set], row.n) for c in open_sets[sets[row.set]] if row[f"v{c}"]]
    named = [(columns[c], [columns[i] for i in held], n) for c, held, n in found]
    return df.sparkSession.createDataFrame(named, "column string, determined_by array<string>, combinations bigint")
