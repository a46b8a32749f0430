"""Export totals to a wide-column key-value store such as HBase.

Cells hold absolute totals rather than increments, so retrying a task or batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import islice
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dnsrollup.sinks.ledger import UpsertTable

CELL_COLUMNS = ("row_key", "family", "qualifier", "cell_value")

Cell = tuple[bytes, bytes, bytes, bytes]


@dataclass(frozen=True)
class CellLayout:
    """Target table, column family and column qualifiers for exported totals."""

    table: str = "dns_counters"
    family: str = "f"
    count_column: str = "cnt"
    day_column: str = "day"

    def __post_init__(self) -> None:
        if self.count_column == self.day_column:
            raise ValueError("the count and the day need different columns")


def to_cells(totals: DataFrame, layout: CellLayout) -> DataFrame:
    """Convert each total to a count cell and a day cell, with all four fields as UTF-8 bytes."""
    values_by_qualifier = F.create_map(
        F.lit(layout.count_column),
        F.col("cnt").cast("string"),
        F.lit(layout.day_column),
        "day",
    )
    string_cells = totals.select(
        "row_key",
        F.lit(layout.family).alias("family"),
        F.explode(values_by_qualifier).alias("qualifier", "cell_value"),
    )
    return string_cells.selectExpr(
        *(f"binary({name}) AS {name}" for name in CELL_COLUMNS)
    )


def decode_cells(cells: DataFrame) -> DataFrame:
    return cells.selectExpr(*(f"string({name}) AS {name}" for name in CELL_COLUMNS))


class CellStore(Protocol):
    """Interface for writing a load's cells to a store."""

    def put(self, table: str, load_id: str, cells: DataFrame) -> None: ...


class FolderCellStore:
    """File-backed substitute for the store that keeps the latest value of each cell, per table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def put(self, table: str, load_id: str, cells: DataFrame) -> None:
        self._table(table).put(load_id, cells)

    def read(self, table: str) -> DataFrame:
        return self._table(table).read()

    def _table(self, table: str) -> UpsertTable:
        schema = ", ".join(f"{name} BINARY" for name in CELL_COLUMNS)
        return UpsertTable(
            self._spark, f"{self._path}/{table}", schema, CELL_COLUMNS[:-1]
        )


class CellClient(Protocol):
    """A connection to an external store, opened inside a task."""

    def put(self, table: str, cells: list[Cell]) -> None: ...

    def close(self) -> None: ...


@dataclass(frozen=True)
class ClientCellStore:
    """Writes cells in batches from the executors, using one client per task.

    ``connect`` is serialized and sent to the executors, so they must be able to import it.
    ``connections`` limits the number of write tasks.
    """

    connect: Callable[[], CellClient]
    cells_per_put: int = 2000
    connections: int | None = None

    def put(self, table: str, load_id: str, cells: DataFrame) -> None:
        connect = self.connect
        cells_per_put = self.cells_per_put

        def write_partition(rows: Iterator[Row]) -> None:
            with closing(connect()) as client:
                while batch := [
                    tuple(map(bytes, row)) for row in islice(rows, cells_per_put)
                ]:
                    client.put(table, batch)

        partitioned = (
            cells.repartition(self.connections, "row_key")
            if self.connections
            else cells
        )
        partitioned.foreachPartition(write_partition)
