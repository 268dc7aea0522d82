"""Jobs that look for the causes and consequences of fraud in ``transfers``.

All start from the audit's cleaned rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkeda.operators.history import activity_before, first_meetings, partners_before
from sparkeda.operators.quality import mismatch_predicate
from sparkeda.operators.rules import telling_rules
from sparkeda.operators.trails import reached_accounts
from sparkeda.plans.transfers import cleaned
from sparkeda.sources import tables
from sparkeda.sources.workspace import ensure_checkpoint_dir, tasks_for

RULE_ATTRIBUTES = ["type", "hour", "amount_digits", "emptied", "recipient_empty", "mismatch"]


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(tables.transfers(spark, data_dir))


def fraud_rule_discovery(spark, data_dir):
    """Combinations of type, hour, size of the amount and balance changes with a raised share of frauds."""
    df = _cleaned(spark, data_dir)
    described = df.select(
        F.upper(F.trim("type")).alias("type"),
        ((F.col("step") - 1) % 24).cast("int").alias("hour"),
        F.length(F.floor("amount").cast("string")).alias("amount_digits"),
        ((F.col("oldbalanceOrg") > 0) & (F.col("newbalanceOrig") == 0)).alias("emptied"),
        ((F.col("oldbalanceDest") == 0) & (F.col("newbalanceDest") == 0)).alias("recipient_empty"),
        mismatch_predicate(df).alias("mismatch"),
        (F.col("isFraud") == 1).alias("fraud"),
    )
    return telling_rules(described, RULE_ATTRIBUTES, "fraud").withColumnRenamed("hits", "frauds")


def stolen_money_trail(spark, data_dir):
    """Every account that the money of fraudulent transfers may have reached, and how soon."""
    df = _cleaned(spark, data_dir)
    # A deposit brings money to the account that it names as its sender.
    moves = F.coalesce(F.upper(F.trim("type")) != "CASH_IN", F.lit(True))
    payments = df.where(moves & F.col("nameDest").isNotNull()).select(
        F.col("nameOrig").alias("source"), F.col("nameDest").alias("target"), "step", "txn_id", "isFraud"
    )
    return reached_accounts(payments, start="isFraud = 1")


def transfer_history_features(spark, data_dir):
    """Every transfer with what its sender and recipient did before its hour."""
    ensure_checkpoint_dir(spark)
    df = _cleaned(spark, data_dir).select("txn_id", "step", "isFraud", "amount", "nameOrig", "nameDest").checkpoint(eager=True)
    senders = activity_before(df, "nameOrig", "step", "amount", within=24).withColumnsRenamed({"recent_count": "sender_count", "recent_amount": "sender_amount"})
    received = df.where("nameDest is not null")
    # The meetings of two accounts are sorted in parts whose size doesn't grow with the table.
    meetings = received.select("nameOrig", "nameDest", "step").distinct().repartition(tasks_for(spark, df.count()), "nameOrig", "nameDest")
    recipients = activity_before(received, "nameDest", "step", "amount", within=24).select(
        "nameDest", "step", F.col("recent_count").alias("recipient_count"), F.col("recent_amount").alias("recipient_amount")
    ).join(partners_before(meetings, "nameDest", "nameOrig", "step", within=24), ["nameDest", "step"])
    pairs = first_meetings(meetings, "nameOrig", "nameDest", "step")
    found = df.join(senders, ["nameOrig", "step"]).join(recipients, ["nameDest", "step"], "left").join(pairs, ["nameOrig", "nameDest", "step"], "left")
    return found.select(
        "txn_id", "step", "isFraud", "sender_count", "sender_amount", "recipient_count", "recipient_amount", F.col("recent_partners").alias("recipient_senders"),
        (F.col("step") - F.col("last_time")).alias("sender_gap"), F.try_divide("amount", "mean_before").alias("amount_ratio"), F.col("is_first").alias("new_recipient"),
    )
