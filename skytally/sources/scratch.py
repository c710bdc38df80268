"""Persist intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skytally.session import temporary_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skytally-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/skytally/{label}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, so that its partitioning and row order stay fixed even if executors are lost."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write `df` to Parquet, clean up its shuffle files, and read the result back.

    Unlike a checkpoint, the result is compressed, supports column pruning and has accurate size statistics.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, label)
    with temporary_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(scratch_path)
    return spark.read.schema(df.schema).parquet(scratch_path)


def checkpoint_in_loop(df: DataFrame, iteration: int) -> DataFrame:
    """Checkpoint `df` in an iterative algorithm. `iteration` is zero-based.

    A checkpoint inherits the optimiser's size estimate, which every self-join squares until the number is large
    enough to stall query planning. Every fourth iteration is therefore written to Parquet to reset the estimate.
    """
    return materialise(df, "step") if iteration % 4 == 3 else checkpoint(df)
