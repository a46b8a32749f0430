"""HBase cell client. Requires the ``happybase`` package on the executors."""

from __future__ import annotations

from dnsrollup.sinks.cells import Cell


class HBaseClient:
    """Writes one batch per call through HBase's Thrift gateway, with the write-ahead log on."""

    def __init__(self, host: str, port: int = 9090) -> None:
        try:
            import happybase
        except ImportError as error:
            raise ImportError("install dnsrollup[hbase] on the executors") from error
        self._connection = happybase.Connection(host, port)

    def put(self, table: str, cells: list[Cell]) -> None:
        with self._connection.table(table).batch() as batch:
            for row_key, family, qualifier, value in cells:
                batch.put(row_key, {family + b":" + qualifier: value})

    def close(self) -> None:
        self._connection.close()
