"""Scratch storage in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from dnsrollup.files import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_ROWS_PER_FILE = 100_000


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_root()


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder under the shared root that is deleted when the application exits."""
    folder = f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    HadoopPath(spark, folder).create_temporary()
    return folder


def materialize(
    df: DataFrame, prefix: str, estimated_rows: int | None = None
) -> DataFrame:
    """Write ``df`` to a Parquet table that lasts until the application exits, and read it back.

    This truncates the lineage, survives executor loss, and gives the planner the actual size.
    Pass ``estimated_rows`` to avoid writing a small table as one tiny file per shuffle partition.
    """
    if estimated_rows is not None:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        df = df.coalesce(max(parallelism, estimated_rows // _ROWS_PER_FILE))
    return ScratchSpace(df.sparkSession).materialize(df, prefix)


class ScratchSpace:
    """A group of materialized tables that are deleted together, such as those of one iteration."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: list[str] = []

    def materialize(self, df: DataFrame, prefix: str) -> DataFrame:
        folder = create_temp_folder(self._spark, prefix)
        self._folders.append(folder)
        df.write.mode("append").parquet(folder)
        return self._spark.read.schema(df.schema).parquet(folder)

    def free(self) -> None:
        """Delete all tables materialized by this instance."""
        while self._folders:
            HadoopPath(self._spark, self._folders.pop()).remove_temporary()


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="dnsrollup-")
