"""Search for combinations of conditions that raise the share of marked rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkeda.operators.quantiles import broadcast_if_small


def telling_rules(rows: DataFrame, attributes: Sequence[str], marked: str, conditions: int = 3, min_recall: float = 5.0) -> DataFrame:
    """Rules that fix one to ``conditions`` of the ``attributes``, the others being null:
    how many rows meet them (``records``), how many of these are ``marked`` (``hits``),
    and their ``precision`` and ``recall`` in percent.

    A rule is kept if it holds at least ``min_recall`` percent of the marked rows, and a
    share of marked rows above that of every rule with fewer of its conditions, the one
    without any included.  A null attribute meets no condition.  Without marked rows
    there are no rules.

    Rows are counted once for each combination of values; all rules are sums of these
    counts.  Dropping a condition never loses marked rows, so rules below ``min_recall`` take no
    part in the comparison, and at most 100 / min_recall rules remain for each choice of attributes.
    """
    attributes = list(attributes)
    counts = rows.groupBy(*attributes).agg(F.count(F.lit(1)).alias("records"), F.count_if(marked).alias("hits"))
    choices = [c for size in range(conditions + 1) for c in combinations(attributes, size)]
    met = reduce(lambda a, b: a & b, [(F.grouping(a) == 1) | F.col(a).isNotNull() for a in attributes])
    sums = counts.groupingSets([[F.col(a) for a in c] for c in choices], *attributes).agg(
        F.sum("records").alias("records"), F.sum("hits").alias("hits"), met.alias("_met")
    )
    # The rule without conditions holds every marked row.
    marked_rows = counts.agg(F.sum("hits").alias("_all"))
    frequent = sums.where("_met").join(F.broadcast(marked_rows), (F.col("hits") > 0) & (F.col("hits") * 100.0 >= F.col("_all") * min_recall))

    def name(kept: Sequence[str]) -> F.Column:
        """The rule of these conditions as text; nulls are left out of it."""
        return F.to_json(F.struct(*[F.col(a) if a in kept else F.lit(None).cast("string").alias(a) for a in attributes]))

    rules = broadcast_if_small(frequent.withColumn("_rule", name(attributes)).drop("_met"))
    wider = F.array_distinct(F.array(*[name(c) for c in choices if len(c) < conditions]))
    pairs = rules.select("_rule", "records", "hits", F.explode(F.array_remove(wider, F.col("_rule"))).alias("_wider"))
    other = rules.select(F.col("_rule").alias("_wider"), F.col("records").alias("_records"), F.col("hits").alias("_hits"))
    # Shares are compared as exact products.
    product = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    no_better = pairs.join(other, "_wider").where(product("hits", "_records") <= product("_hits", "records")).select("_rule")
    return rules.where(F.col("_rule") != "{}").join(no_better, "_rule", "left_anti").select(
        *attributes, "records", "hits", (F.col("hits") * 100.0 / F.col("records")).alias("precision"), (F.col("hits") * 100.0 / F.col("_all")).alias("recall")
    )
