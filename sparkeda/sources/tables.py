"""Readers for the Parquet tables the jobs profile.

A data folder holds one ``<name>.parquet`` per table.  Reads are lazy: filters
and column choices made later reach the Parquet scan (predicate pushdown and
column pruning), so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRANSFER_COLUMNS = [
    "txn_id", "step", "type", "amount", "nameOrig", "oldbalanceOrg",
    "newbalanceOrig", "nameDest", "oldbalanceDest", "newbalanceDest",
    "isFraud", "isFlaggedFraud", "loaded_at",
]

# Money columns of a transfer: the amount and the four balances.
MONEY_COLUMNS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]

# Numeric columns profiled for transfers (txn_id is an identifier).
TRANSFER_NUMERIC = [
    "step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
    "newbalanceDest", "isFraud", "isFlaggedFraud",
]

# Text columns of transfers.
TRANSFER_TEXT = ["type", "nameOrig", "nameDest"]

# Measurement names, in array order, for the flower measurement arrays.
MEASUREMENT_NAMES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table in the splits that its files give."""
    return spark.read.parquet(table_path(data_dir, name))


def transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transfers")


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def flower_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flower_samples")


def species_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "species_codes")


def ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_lines")


def mark_categorical(df: DataFrame, *names: str) -> DataFrame:
    """Tag columns as categorical in the schema metadata; values are unchanged."""
    return df.withColumns(
        {
            n: F.col(n).alias(n, metadata={**df.schema[n].metadata, "categorical": True})
            for n in names
        }
    )
