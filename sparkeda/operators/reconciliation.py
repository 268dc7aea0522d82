"""Two-sided comparison of records that have no common id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkeda.functions.expr import clean_double


def reconcile(one: DataFrame, other: DataFrame, by: Sequence[str], amount: str, names: tuple[str, str], tolerance: float = 1.0) -> DataFrame:
    """Records and amounts of both sides for every value of ``by``, nulls being equal.

    For sides called a and b the columns are a_records, b_records, a_amount, b_amount (sums
    of the amounts that aren't missing, null if all are) and ``status``: missing_in_a,
    missing_in_b, count_differs, amount_differs (by more than ``tolerance``, or
    one side has none) or agrees.  Both sides are added up together, so repeated records
    never multiply and nothing is joined.
    """
    sides = [
        df.select(*by, F.lit(place).alias("_side"), clean_double(df, amount).alias("_amount")) for place, df in enumerate((one, other))
    ]
    mine = [F.when(F.col("_side") == place, True) for place in (0, 1)]
    sums = sides[0].unionByName(sides[1]).groupBy(*by).agg(
        *[F.count(side).alias(f"{n}_records") for side, n in zip(mine, names)],
        *[F.sum(F.when(side, F.col("_amount"))).alias(f"{n}_amount") for side, n in zip(mine, names)],
    )
    (a, b), (x, y) = ([F.col(f"{n}_{what}") for n in names] for what in ("records", "amount"))
    status = (
        F.when(a == 0, f"missing_in_{names[0]}").when(b == 0, f"missing_in_{names[1]}").when(a != b, "count_differs")
        .when((F.abs(x - y) > tolerance) | (x.isNull() != y.isNull()), "amount_differs").otherwise("agrees")
    )
    return sums.withColumn("status", status)
