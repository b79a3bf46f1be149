"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from doorstep.session import is_local
from doorstep.sources import files
from doorstep.sources.tables import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        checkpoint_dir = files.create_temp_dir(spark, tempfile.gettempdir(), "doorstep")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    return files.create_temp_dir(spark, get_checkpoint_dir(spark), prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. Use for aggregates that are read in full."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Use for large tables that benefit from column pruning."""
    return write_table(df, f"{create_scratch_dir(df.sparkSession, 'stage')}/rows")
