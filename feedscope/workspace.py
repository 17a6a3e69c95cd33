"""Intermediate data, kept in the folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from functools import cache
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_materialized: WeakSet[DataFrame] = WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, so it is computed once and survives executor loss.

    A DataFrame produced by this function is returned unchanged, so an operator that reads its
    input twice can call this without checking whether the caller already has.
    """
    if df in _materialized:
        return df
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    checkpointed_df = df.checkpoint()
    _materialized.add(checkpointed_df)
    return checkpointed_df


@cache
def _get_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="feedscope-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
