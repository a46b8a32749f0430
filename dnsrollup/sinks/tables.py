"""Writers for plain Parquet tables. Partition columns are non-null strings.

Writers that return a DataFrame read it back from the written table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsrollup.files import HadoopPath

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

Partition = dict[str, str]

_SPLITS_PER_PARTITION = 4
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def overwrite_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the entire table at ``path``."""
    writer = cluster_for_write(df, *partition_by).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return _read_back(df, path, partition_by)


def write_once(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write the table unless a ``_SUCCESS`` marker shows that a previous run completed it."""
    if HadoopPath(df.sparkSession, f"{path}/_SUCCESS").exists():
        return _read_back(df, path, partition_by)
    return overwrite_table(df, path, *partition_by)


def overwrite_partitions(
    df: DataFrame, path: str, *partition_by: str, cluster: bool = True, **options: str
) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    Disable ``cluster`` to skip the shuffle when each task already holds few partitions.
    """
    output_df = cluster_for_write(df, *partition_by) if cluster else df
    writer = output_df.write.options(partitionOverwriteMode="dynamic", **options)
    writer.mode("overwrite").partitionBy(*partition_by).parquet(path)


def replace_partitions(
    df: DataFrame,
    path: str,
    *partition_by: str,
    cluster: bool = True,
    is_outdated: Callable[[Partition, set[str]], bool] | None = None,
) -> DataFrame:
    """Run ``overwrite_partitions`` and return the full table.

    A partition that receives no rows may be stale because its result is now empty. ``is_outdated``
    is called with each such partition and the ``day`` values written; if true, it is truncated.
    """
    table_dir = HadoopPath(df.sparkSession, path)
    files_before = set(table_dir.files_at(len(partition_by))) if is_outdated else set()
    overwrite_partitions(df, path, *partition_by, cluster=cluster)
    if files_before:
        files_after = set(table_dir.files_at(len(partition_by)))
        days = {
            partition.get("day")
            for partition in _parse_partitions(files_after - files_before).values()
        }
        for folder, partition in _parse_partitions(files_after & files_before).items():
            if is_outdated(partition, days):
                overwrite_table(df.drop(*partition_by).limit(0), f"{path}/{folder}")
    return _read_back(df, path, partition_by)


def list_partitions(spark: SparkSession, path: str, depth: int) -> list[Partition]:
    """List the partitions of a table with ``depth`` partition columns."""
    return list(_parse_partitions(HadoopPath(spark, path).files_at(depth)).values())


def with_status(df: DataFrame) -> DataFrame:
    """Add ``status`` so that rows with a ``reject_reason`` are quarantined in the same write."""
    status = F.when(F.isnull("reject_reason"), ACCEPTED).otherwise(QUARANTINED)
    return df.withColumn("status", status)


def filter_accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.col("status") == ACCEPTED)


def cluster_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance rows to write few files per partition, salting to spread each across tasks.

    Adaptive query execution then coalesces small shuffle partitions and splits large ones.
    """
    if not partition_by:
        return df
    salted_df = df.selectExpr("*", f"pmod(hash(*), {_SPLITS_PER_PARTITION}) AS _share")
    return salted_df.hint("rebalance", *partition_by, "_share").drop("_share")


def _parse_partitions(files: Iterable[str]) -> dict[str, Partition]:
    """Map each file's directory to its partition column values."""

    def parse_folder(folder: str) -> Partition:
        pairs = (part.split("=", 1) for part in folder.split("/"))
        return {
            name: "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
            for name, value in pairs
        }

    return {
        folder: parse_folder(folder)
        for folder in {file.rpartition("/")[0] for file in files}
    }


def _read_back(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    # Spark does not distinguish empty strings from nulls in partition directory names.
    columns = [
        f"coalesce({name}, '') AS {name}" if name in partition_by else name
        for name in df.columns
    ]
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*columns)
