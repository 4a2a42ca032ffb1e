"""Checkpoint intermediate results so that they survive executor loss.

All data is written under `spark.checkpoint.dir`, a directory shared by all nodes.
"""

import os
import re
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    If none is configured, a local session falls back to `ROOKWATCH_WORK_DIR` and then to its
    warehouse directory. A cluster session must configure one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        checkpoint_dir = (
            os.environ.get("ROOKWATCH_WORK_DIR") or f"{warehouse_dir}/rookwatch-work"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_and_reload(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` as Parquet under the checkpoint directory and read them back."""
    path = new_work_dir(rows.sparkSession, "step")
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, save them to shared storage and truncate their lineage."""
    if _is_size_estimate_excessive(rows):
        return write_and_reload(rows)
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the named aggregates in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(agg.alias(name) for name, agg in aggregates.items())
    )
    return materialize(observed), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, count=F.count("*"))
    return materialized, metrics["count"]


def _is_size_estimate_excessive(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for `rows` has reached hundreds of digits.

    A checkpoint inherits its plan's estimate and each join multiplies estimates, so in a loop they
    grow until planning stalls. Writing and reloading resets the estimate to the actual size.
    """
    plan_stats = rows._jdf.queryExecution().optimizedPlan().stats().simpleString()
    return any(int(exponent) > 400 for exponent in re.findall(r"E\+(\d+)", plan_stats))
