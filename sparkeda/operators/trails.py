"""Trails through payments: which accounts money may have reached, and how soon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkeda.operators.quantiles import broadcast_if_small
from sparkeda.sources.workspace import run_dir

_REACHED = "account string, arrival struct<step: bigint, txn_id: bigint>, hops int"


def reached_accounts(payments: DataFrame, start: str) -> DataFrame:
    """Every account that a trail of ``payments`` (source, target, step, txn_id) reaches.

    A trail begins with a payment where ``start`` holds.  It goes on with any later payment
    out of the account that it has reached, later by step and then txn_id.
    Returns ``account``, ``hops`` (the payments in the shortest trail to it), and
    ``first_step`` and ``first_txn_id`` of the earliest payment that ends a trail there.
    Accounts and times must not be null.

    Each round follows the accounts that the last one reached for the first time, or
    earlier than known before, and only the payments between the new and the old time: those
    after the old one were followed then.  So a payment is followed once at most, whatever the
    number of rounds, which is that of the payments in the longest trail needed.
    """
    spark = payments.sparkSession
    folder = run_dir(spark, "trails")
    payments.select("source", "target", F.struct("step", "txn_id").alias("arrival"), F.expr(start).alias("starts")).write.parquet(f"{folder}/payments")
    stored = spark.read.parquet(f"{folder}/payments")
    # Every round adds what it found; an account's best is the least of all rounds.
    spark.createDataFrame([], _REACHED).write.parquet(f"{folder}/reached")
    reached = lambda: spark.read.schema(_REACHED).parquet(f"{folder}/reached")

    arrivals, hops = stored.where("starts"), 1
    while True:
        known = reached().groupBy("account").agg(F.min("arrival").alias("known"))
        new = arrivals.groupBy(F.col("target").alias("account")).agg(F.min("arrival").alias("arrival"))
        better = new.join(known, "account", "left").where("known is null or arrival < known")
        frontier = broadcast_if_small(better)
        if frontier.isEmpty():
            break
        frontier.select("account", "arrival", F.lit(hops).alias("hops")).write.mode("append").parquet(f"{folder}/reached")
        since = frontier.select(F.col("account").alias("source"), F.col("arrival").alias("since"), "known")
        arrivals = stored.join(since, "source").where("arrival > since and (known is null or arrival <= known)")
        hops += 1
    best = reached().groupBy("account").agg(F.min("hops").alias("hops"), F.min("arrival").alias("arrival"))
    return best.select("account", "hops", F.col("arrival.step").alias("first_step"), F.col("arrival.txn_id").alias("first_txn_id"))
