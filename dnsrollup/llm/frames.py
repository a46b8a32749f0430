"""DataFrame helpers for applying Arrow functions to blocks of texts."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from dnsrollup.llm.words import BLOCK_BYTES, block_slices

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., pa.StructArray],
    schema: str,
    *inputs: str | Column,
) -> DataFrame:
    """Add the fields of ``schema`` as columns, replacing any columns with the same names.

    ``func`` receives one Arrow array per input, in blocks of bounded size; the first input must
    be the text. The other columns never leave the JVM. The results pass through the ``inline``
    generator so that a downstream filter on them does not make Spark evaluate the UDF twice.
    """
    configure_arrow_batch_size(df)
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        blocks = (
            [column[rows] for column in columns] for rows in block_slices(columns[0])
        )
        results = [func(*block).cast(arrow_type) for block in blocks]
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(results, arrow_type).combine_chunks()

    results = F.arrow_udf(apply_in_blocks, struct_type)(*inputs)
    return df.select(
        *columns_except(df, *struct_type.names), F.inline(F.array(results))
    )


def configure_arrow_batch_size(df: DataFrame) -> None:
    """Limit Arrow batches to one block, unless the session already sets a batch size.

    Spark's default batches hold 10,000 texts, and the JVM and the worker each keep several copies.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, BLOCK_BYTES)


def sanitize_utf8(name: str = "text") -> Column:
    """Replace invalid UTF-8 bytes with replacement characters so the column is safe to decode."""
    return F.make_valid_utf8(name)


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return the columns of ``df`` not in ``excluded``, quoted to allow special characters."""
    remaining = (name for name in df.columns if name.lower() not in excluded)
    return [F.col("`" + name.replace("`", "``") + "`") for name in remaining]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_with_code(df: DataFrame, value: object) -> Broadcast:
    """Broadcast an object of bounded size, with its code, to the tasks that will read ``df``."""
    return df.sparkSession.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Unpickles as the wrapped value. A plain broadcast would pickle its class by reference."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
