"""Jobs over the raw CSV export lines of transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkeda.functions.expr import with_one_row
from sparkeda.operators.reconciliation import reconcile
from sparkeda.sources import tables
from sparkeda.sources.ledger import ingest
from sparkeda.sources.workspace import run_dir


def ledger_csv_ingest(spark: SparkSession, data_dir: str):
    """Parse every line of ``ledger_lines``; writes rows, quarantine and
    per-file counts to a run folder and returns the typed rows."""
    return ingest(tables.ledger_lines(spark, data_dir), run_dir(spark, "ledger_csv_ingest"))


def run_reconciliation(lines: DataFrame, transfers: DataFrame, out_dir: str) -> DataFrame:
    """Where exported ledger files and the transfers of the same steps disagree.

    Lines that don't parse are kept in ``out_dir/quarantine`` with their reason, and the
    number of groups for each status, agreeing ones included, in ``out_dir/status_counts``.
    """
    ledger = ingest(lines, out_dir)
    exported = ledger.agg(F.min("step").alias("_first"), F.max("step").alias("_last"))
    # Copies of a transfer repeat its id.
    records = transfers.select("txn_id", "step", "nameOrig", "nameDest", "amount").transform(with_one_row, exported)
    records = records.where(F.col("step").between(F.col("_first"), F.col("_last"))).dropDuplicates(["txn_id"])
    keys = {n: F.nullif(F.trim(n), F.lit("")) for n in ("nameOrig", "nameDest")}
    by = ["step", *keys]
    groups = reconcile(ledger.withColumns(keys), records.withColumns(keys), by, "amount", ("ledger", "transfer"))
    # The transfers table has a plural name.
    groups = groups.replace("missing_in_transfer", "missing_in_transfers", ["status"])
    groups.write.mode("overwrite").parquet(f"{out_dir}/groups")
    groups = lines.sparkSession.read.parquet(f"{out_dir}/groups")
    groups.groupBy("status").agg(F.count(F.lit(1)).alias("groups")).write.mode("overwrite").parquet(f"{out_dir}/status_counts")
    return groups.where("status != 'agrees'")


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List what the exported ledger and the transfers table don't both hold."""
    lines = tables.read_table(spark, data_dir, "ledger_exports")
    return run_reconciliation(lines, tables.transfers(spark, data_dir), run_dir(spark, "ledger_reconciliation"))
