"""Tests for the sources and the key-value sink that run without an external server."""

import gzip
import sys
import uuid
from unittest.mock import MagicMock

import pytest

from dnsrollup.feeds import Feed
from dnsrollup.operators.address_plan import filter_ranges_for_feeds
from dnsrollup.sinks.cells import CellLayout, ClientCellStore, to_cells
from dnsrollup.sinks.hbase import HBaseClient
from dnsrollup.sources.messages import KafkaTopics, TextFiles, parse_kafka_records
from dnsrollup.sources.ranges import RangeDatabase
from tests.support.plans import get_query_plan
from tests.support.tables import make_df, messages, collect_sorted_rows


def test_kafka_options():
    source = KafkaTopics(
        "broker.example.com:9092", ["a", "b"], "largest", min_partitions=64
    )
    assert source.reader_options() == {
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }
    with pytest.raises(ValueError, match="starting_offsets"):
        KafkaTopics("broker.example.com:9092", ["a"], "middle")


def test_kafka_records_are_parsed_into_message_schema(spark):
    records_df = spark.sql(
        "SELECT binary('rs-1') AS key, binary('é|b') AS value, 'north' AS topic, 0 AS partition,"
        " 7L AS offset, TIMESTAMP '2024-01-01 12:00:00' AS timestamp"
    )
    parsed_df = parse_kafka_records(records_df)
    assert parsed_df.dtypes == make_df(spark, [], "dns_messages").dtypes
    assert collect_sorted_rows(parsed_df) == messages(["é|b"], first_offset=7)


def test_reads_compressed_text_logs(spark, tmp_path):
    (tmp_path / "rs-1.log.gz").write_bytes(gzip.compress(b"a|b\n\n"))
    messages_df = TextFiles(str(tmp_path), "north").read(spark)
    assert messages_df.dtypes == make_df(spark, [], "dns_messages").dtypes
    assert collect_sorted_rows(messages_df, "topic", "log_line") == [
        ("north", ""),
        ("north", "a|b"),
    ]


def test_province_filter_is_pushed_down_to_jdbc(spark):
    # Use Spark's bundled Derby as an in-memory database in this JVM. It does not open a port.
    url = "jdbc:derby:memory:ranges"
    spark.sparkContext._jvm.System.setProperty(
        "derby.stream.error.field", "java.lang.System.err"
    )
    source_df = make_df(
        spark,
        [("1", "9", 2, 750000), ("1", "9", 3, 110000), ("x", "9", 4, 750000)],
        "int_startip STRING, int_endip STRING, user_type INT, location INT",
    )
    column_types = "int_startip VARCHAR(20), int_endip VARCHAR(20)"
    source_df.write.option("createTableColumnTypes", column_types).jdbc(
        f"{url};create=true", "plan"
    )

    ranges_df = filter_ranges_for_feeds(
        RangeDatabase(url, "plan").read(spark), [Feed("north", "1")]
    )

    assert collect_sorted_rows(ranges_df) == [("750000", 1, 9, "2")]
    assert "EqualTo(location,750000)" in get_query_plan(ranges_df)


def test_cell_store_writes_byte_encoded_cells_in_batches(spark, tmp_path):
    class RecordingClient:
        def __init__(self):
            self.puts = []

        def put(self, table, cells):
            self.puts.append(repr((table, cells)))

        def close(self):
            (tmp_path / uuid.uuid4().hex).write_text("\n".join(self.puts))

    totals_df = make_df(
        spark, [("é", 5, "20240101")], "row_key STRING, cnt BIGINT, day STRING"
    )
    store = ClientCellStore(RecordingClient, cells_per_put=1, connections=1)
    store.put("totals", "load", to_cells(totals_df, CellLayout()))

    (connection_log,) = tmp_path.iterdir()
    assert connection_log.read_text().splitlines() == [
        repr(("totals", [("é".encode(), b"f", b"cnt", b"5")])),
        repr(("totals", [("é".encode(), b"f", b"day", b"20240101")])),
    ]


def test_hbase_client_sends_one_batch_per_put(monkeypatch):
    happybase = MagicMock()
    monkeypatch.setitem(sys.modules, "happybase", happybase)
    HBaseClient("hbase.example.com").put("totals", [(b"key", b"f", b"cnt", b"5")])

    table = happybase.Connection.return_value.table
    table.assert_called_once_with("totals")
    batch = table.return_value.batch.return_value.__enter__.return_value
    batch.put.assert_called_once_with(b"key", {b"f:cnt": b"5"})
