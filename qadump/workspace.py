"""Where jobs keep their intermediate and published data.

Jobs write under the shared folder named by the session's checkpoint
directory (``spark.checkpoint.dir``), so staged tables survive the loss of an
executor.  Only a local session without that setting gets a fresh temporary
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="qadump-")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no other run uses: ``<checkpoint root>/qadump/<name>-<uuid>``."""
    return f"{checkpoint_root(spark)}/qadump/{name}-{uuid.uuid4().hex[:12]}"


def cluster_for_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows of the same output partition into few tasks before a write.

    Without this every task writes one file per partition value it holds, so
    files grow as tasks x sites.  The rebalance hint shuffles on the partition
    columns and lets adaptive execution split a partition value that holds
    many rows over several tasks and merge small ones.
    """
    return df.hint("rebalance", *partition_by)


def of_sites(df: DataFrame, sites: list[str]) -> DataFrame:
    """The rows of these sites.  A join takes many thousands of them, where a condition would name each one."""
    named = df.sparkSession.createDataFrame([(site,) for site in sites], "site string")
    return df.join(F.broadcast(named), "site", "left_semi").select(*df.columns)


def stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting its lineage."""
    if partition_by:
        writer = cluster_for_write(df, partition_by).write.mode("overwrite").partitionBy(*partition_by)
    else:
        writer = df.write.mode("overwrite")
    writer.parquet(path)
    # The schema is known, so reading back needs no footer scan or inference;
    # partition columns come last, as Spark lays them out.
    parts = partition_by or []
    ordered = [f for f in df.schema.fields if f.name not in parts] + [df.schema[c] for c in parts]
    return df.sparkSession.read.schema(StructType(ordered)).parquet(path)


Result = TypeVar("Result")


def together(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs at the same time, so that the tail of one leaves no executor idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]
