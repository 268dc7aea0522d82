"""What was known of an account before each hour, from sums by account and hour.

All windows here run over one row for each account (or pair of accounts) and time step,
so an account with a large share of all rows has no more of them than there are steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def activity_before(rows: DataFrame, account: str, time: str, amount: str, within: int) -> DataFrame:
    """For each ``account`` and ``time`` with rows, those of the account before that time: ``recent_count`` and
    ``recent_amount`` of the last ``within`` steps, ``last_time`` with rows, and the mean amount
    of all (``mean_before``).  The last two are null if there are none before."""
    steps = rows.groupBy(account, time).agg(F.count(F.lit(1)).alias("_n"), F.sum(amount).alias("_sum"))
    ordered = Window.partitionBy(account).orderBy(time)
    recent = ordered.rangeBetween(-within, -1)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    return steps.select(
        account, time,
        F.coalesce(F.sum("_n").over(recent), F.lit(0)).alias("recent_count"), F.coalesce(F.sum("_sum").over(recent), F.lit(0.0)).alias("recent_amount"),
        F.lag(time).over(ordered).alias("last_time"), F.try_divide(F.sum("_sum").over(before), F.sum("_n").over(before)).alias("mean_before"),
    )


def partners_before(meetings: DataFrame, account: str, partner: str, time: str, within: int) -> DataFrame:
    """For each ``account`` and ``time`` with rows, the number of different partners it
    had in the ``within`` steps before (``recent_partners``).

    ``meetings`` holds one row for each account, partner and time.  A meeting counts from the next
    step on until it is too old or the partner returns, so partners are
    counted by adding up who comes and who goes, and no set of them is ever held.
    """
    again = F.lead(time).over(Window.partitionBy(account, partner).orderBy(time))
    gone = F.least(F.col(time) + within, again) + 1
    change = lambda at, by, met: F.struct(at.alias(time), F.lit(by).alias("_change"), F.lit(met).alias("_met"))
    changes = meetings.select(account, partner, time, gone.alias("_gone")).select(
        account, F.inline(F.array(change(F.col(time), 0, True), change(F.col(time) + 1, 1, False), change(F.col("_gone"), -1, False)))
    )
    steps = changes.groupBy(account, time).agg(F.sum("_change").alias("_change"), F.max("_met").alias("_met"))
    upto = Window.partitionBy(account).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    return steps.withColumn("recent_partners", F.sum("_change").over(upto)).where("_met").select(account, time, "recent_partners")


def first_meetings(meetings: DataFrame, account: str, partner: str, time: str) -> DataFrame:
    """``meetings`` with ``is_first``: whether account and partner never met before that time."""
    earlier = F.lag(time).over(Window.partitionBy(account, partner).orderBy(time))
    return meetings.select(account, partner, time, earlier.isNull().alias("is_first"))
