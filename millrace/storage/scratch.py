"""Checkpoints and intermediate data, kept on shared storage to survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from millrace.session import is_local
from millrace.storage import filesystem


def _create_local_temp_folder() -> str:
    """Create a local temporary directory that is deleted on process exit."""
    temp_dir = tempfile.mkdtemp(prefix="millrace-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _create_local_temp_folder())
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    scratch_dir = f"{_get_checkpoint_folder(spark)}/scratch-{uuid.uuid4().hex}"
    filesystem.make_temporary_folder(spark, scratch_dir)
    return scratch_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    _get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Materialize like ``checkpoint``, but as Parquet for column pruning and accurate size statistics."""
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cleanup_shuffle_files(materialized_df: DataFrame) -> None:
    """Delete the shuffle files of a DataFrame that has been collected or checkpointed.

    Spark would otherwise retain them until the DataFrame is garbage collected.
    """
    materialized_df.rdd.cleanShuffleDependencies(blocking=True)
