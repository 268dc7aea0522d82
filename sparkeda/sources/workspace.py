"""Where jobs keep the tables they write: the cluster's shared checkpoint folder.

Reports, cleaned tables, streaming checkpoints and materialized sort orders
are written below ``spark.checkpoint.dir``, the folder the cluster shares
between executors, so a lost executor never takes data with it.  Only a
local-mode session that has no such folder gets a fresh private one, kept by
its context for the rest of its life.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(_CONF, None)
    if value:
        return value
    return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for materialized data, from ``spark.checkpoint.dir``."""
    root = _configured_dir(spark)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (e.g. on HDFS or object storage)"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sparkeda-"))
    return sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root}/rdd")
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; nothing else writes there."""
    return f"{checkpoint_root(spark)}/sparkeda/{job}/{uuid.uuid4().hex}"


# Rows that a task sorts or groups at a time, where the number of tasks is chosen here.
TASK_ROWS = 1_000_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Tasks to deal ``rows`` to, so that the memory of one doesn't grow with the table."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def write_reports(reports: Mapping[str, DataFrame], out_dir: str, at_once: int = 4) -> None:
    """Write each table below ``out_dir`` under its name.  A few are written at the same
    time, so that the last tasks of one leave no executor idle."""

    def write(name: str) -> None:
        reports[name].write.mode("overwrite").parquet(f"{out_dir}/{name}")

    with ThreadPoolExecutor(at_once) as pool:
        # Reading the results raises the error of a table that couldn't be written.
        list(pool.map(write, reports))
