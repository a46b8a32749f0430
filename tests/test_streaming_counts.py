"""End-to-end tests for the main streaming job, from the settings file to the counter table."""

import json
import shutil
from pathlib import Path

import pytest

from dnsrollup.settings import load_settings
from dnsrollup.sinks.cells import FolderCellStore, decode_cells
from dnsrollup.sinks.counters import CounterTable
from dnsrollup.sinks.positions import PositionStore
from dnsrollup.sources.messages import KafkaTopics
from dnsrollup.sources.ranges import RangeDatabase
from dnsrollup.streaming.counts import RunningCounts
from dnsrollup.streaming.landing import CheckResults
from dnsrollup.streaming.service import create_count_job, run_streams, start_streams
from tests.support.failures import stopping
from tests.support.tables import (
    NOON,
    line,
    messages,
    collect_sorted_rows,
    salt_key,
    write_rows,
    write_tables,
)

FIRST_BATCH = [
    "10.0.0.0|www.example.com|20240101120700|192.0.2.1;192.0.2.2",
    "10.0.200.127|WWW.Example.COM.|20240101120959|192.0.2.1|0",
    "10.0.1.9|www.example.com|20240101121000|192.0.2.1",
    "10.1.1.1|example.org|20240101235959|;",
    "10.0.200.128|www.example.com|20240101120700|192.0.2.1",
    "10.0.1.1|_srv.example.com|20240101120700|192.0.2.1",
    "10.0.1.1|www.example.com|20240101120700|",
    "bad-ip|www.example.com|20240101120700|192.0.2.1",
    "10.0.1.1|www.example.com|20240101126000|192.0.2.1",
]
LATE_BATCH = [
    "10.0.1.1|www.example.com?|20240101120500|192.0.2.1",
    "10.1.1.1|example.org|20240101235500||0",
]
EXPECTED_NEXT_SLOT_ROW = (
    "030045a3|03|2024010112|www.example.com|NULL|3|192.0.2.1|1|750000"
)
EXPECTED_BUSY_SLOT_ROW = (
    "40c412d1|02|2024010112|www.example.com|NULL|3|192.0.2.1|1|750000"
)
EXPECTED_NO_ANSWER_ROW = "954189a8|12|2024010123|example.org|NULL|3|-1|2|750000"


class StreamingTestEnv:
    """Test harness that sets up a settings file and an input directory for messages."""

    def __init__(self, spark, base_dir, top="", kind="parquet", bottom="", **tables):
        self.spark, self.folder = spark, base_dir
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir()
        write_tables(base_dir, **tables)
        settings_toml = f"""
            output = "{base_dir}/out"
            batch_seconds = 1
            {top}
            ranges = {{ path = "{base_dir}/ip_ranges.parquet" }}
            source = {{ kind = "{kind}", path = "{self.inbox}" }}
            [[feeds]]
            topic = "north"
            province = 1
            {bottom}
        """
        (base_dir / "stream.toml").write_text(settings_toml)
        self.settings = load_settings(str(base_dir / "stream.toml"))
        self.counters = CounterTable(spark, f"{base_dir}/out/counters")

    def deliver(self, lines, **message_kwargs):
        filename = f"{len(list(self.inbox.iterdir()))}.parquet"
        write_rows(
            self.inbox / filename, "dns_messages", messages(lines, **message_kwargs)
        )

    def run(self):
        run_streams(self.spark, self.settings, until_caught_up=True)
        return self.totals()

    def totals(self):
        return dict(collect_sorted_rows(self.counters.totals(), "row_key", "cnt"))


def test_totals_are_correct_after_restarts_late_records_and_batch_replay(
    spark, tmp_path
):
    env = StreamingTestEnv(spark, tmp_path)
    env.deliver(FIRST_BATCH)
    env.deliver(FIRST_BATCH, topic="another")
    assert env.run() == {
        EXPECTED_NEXT_SLOT_ROW: 1,
        EXPECTED_BUSY_SLOT_ROW: 2,
        EXPECTED_NO_ANSWER_ROW: 1,
    }

    env.deliver(LATE_BATCH)
    with stopping(RunningCounts, "add_batch", after_call=True):
        env.run()
    assert env.run() == {
        EXPECTED_NEXT_SLOT_ROW: 1,
        EXPECTED_BUSY_SLOT_ROW: 3,
        EXPECTED_NO_ANSWER_ROW: 2,
    }


def test_batches_from_new_checkpoint_are_not_treated_as_replays(
    spark, tmp_path_factory
):
    old_env, new_env = (
        StreamingTestEnv(spark, tmp_path_factory.mktemp("job")) for _ in range(2)
    )
    old_env.deliver(FIRST_BATCH)
    old_env.run()
    shutil.copytree(old_env.folder / "out/counters", new_env.folder / "out/counters")
    new_env.deliver(LATE_BATCH)
    assert new_env.run() == {
        EXPECTED_NEXT_SLOT_ROW: 1,
        EXPECTED_BUSY_SLOT_ROW: 3,
        EXPECTED_NO_ANSWER_ROW: 2,
    }


def test_batch_without_countable_lines_writes_no_counter_files(spark, tmp_path):
    env = StreamingTestEnv(spark, tmp_path)
    env.deliver(FIRST_BATCH[4:])
    assert env.run() == {}
    assert not [
        path for path in (tmp_path / "out/counters").rglob("*") if path.is_file()
    ]


def test_running_stream_processes_new_messages(spark, tmp_path):
    env = StreamingTestEnv(spark, tmp_path)
    (query,) = start_streams(spark, env.settings)
    try:
        for count in (1, 2):
            write_rows(tmp_path / "next", "dns_messages", messages(LATE_BATCH[:1]))
            (tmp_path / "next").rename(env.inbox / f"{count}.parquet")
            while env.totals() != {EXPECTED_BUSY_SLOT_ROW: count}:
                assert len(query.recentProgress) < 5
                query.processAllAvailable()
    finally:
        query.stop()


def test_seeds_counters_exports_cells_and_writes_validation_results(spark, tmp_path):
    env = StreamingTestEnv(
        spark,
        tmp_path,
        top=f'opening_counters = "{tmp_path}/stored_counters.parquet"',
        bottom=f"""
            [check_results]
            path = "{tmp_path}/lines"
            correct_files = 2
            error_files = 1
            [export]
            path = "{tmp_path}/cells"
            table = "totals"
            family = "d"
            count_column = "n"
        """,
        stored_counters=[
            (EXPECTED_BUSY_SLOT_ROW, "040", None),
            (EXPECTED_NEXT_SLOT_ROW, "n/a", "x"),
            ("odd key", "5", None),
        ],
    )
    env.deliver(FIRST_BATCH)
    env.run()
    env.deliver(LATE_BATCH, first_offset=9)

    assert env.run() == {
        EXPECTED_NEXT_SLOT_ROW: 1,
        EXPECTED_BUSY_SLOT_ROW: 43,
        EXPECTED_NO_ANSWER_ROW: 2,
        "odd key": 5,
    }
    assert collect_sorted_rows(spark.read.parquet(env.counters.quarantine_path)) == [
        (EXPECTED_NEXT_SLOT_ROW, "n/a", "x")
    ]
    assert collect_sorted_rows(
        decode_cells(FolderCellStore(spark, f"{tmp_path}/cells").read("totals"))
    ) == [
        cell
        for key, total in [
            (EXPECTED_NEXT_SLOT_ROW, "1"),
            (EXPECTED_BUSY_SLOT_ROW, "43"),
            (EXPECTED_NO_ANSWER_ROW, "2"),
        ]
        for cell in [(key, "d", "day", "20240101"), (key, "d", "n", total)]
    ]
    errors_df = (
        CheckResults(spark, f"{tmp_path}/lines").read().filter("verdict = 'error'")
    )
    assert collect_sorted_rows(errors_df, "msg_offset", "reject_reason") == [
        (6, "too_few_fields"),
        (7, "field_0"),
        (8, "field_2"),
    ]
    assert len(list(tmp_path.glob("lines/correct/batch=*-0/*.parquet"))) == 2
    assert len(list(tmp_path.glob("lines/error/*/*.parquet"))) == 1


def test_migration_resumes_from_committed_offsets_across_restart(spark, tmp_path):
    env = StreamingTestEnv(
        spark,
        tmp_path,
        top=f'opening_counters = "{tmp_path}/stored_counters.parquet"',
        bottom=f"""
            consumer_group = "old"
            [[feeds]]
            topic = "broken"
            province = 1
            delimiter = ""
            [check_results]
            path = "{tmp_path}/lines"
            [positions]
            offset_commits = "{tmp_path}/offset_commits.parquet"
            retention_marks = "{tmp_path}/retention_marks.parquet"
        """,
        stored_counters=[(EXPECTED_BUSY_SLOT_ROW, "100", None)],
        offset_commits=[
            (1, "old", "north", 0, 3, NOON),
            (2, "old", "north", 1, 1, NOON),
        ],
        retention_marks=[("north", 1, NOON, 4)],
    )
    for partition in range(3):
        env.deliver([*LATE_BATCH[:1] * 5, None], partition=partition)
    env.deliver(LATE_BATCH, topic="broken")
    with stopping(PositionStore, "save"):
        env.run()
    assert env.run() == {EXPECTED_BUSY_SLOT_ROW: 100 + 2 + 1 + 5}

    write_rows(
        tmp_path / "offset_commits.parquet",
        "offset_commits",
        [(3, "old", "north", 0, 99)],
    )
    env.deliver(LATE_BATCH[:1], first_offset=6)
    assert env.run() == {EXPECTED_BUSY_SLOT_ROW: 109}
    assert CheckResults(spark, f"{tmp_path}/lines").read().count() == 9 + 3
    saved_offsets = collect_sorted_rows(
        PositionStore(spark, f"{tmp_path}/out/positions").read()
    )
    assert saved_offsets == [
        ("old", "north", 0, 7),
        ("old", "north", 1, 6),
        ("old", "north", 2, 6),
    ]
    offset_resets = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/resets"), "partition_id", "status"
    )
    assert offset_resets == [(1, "expired"), (2, "unsaved")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/refused"), "topic"
    ) == [("broken",)]

    kafka_source = KafkaTopics(
        "broker.example.com:9092", ["north", "broken"], partitions={"north": 4}
    )
    options = (
        create_count_job(spark, env.settings).positioned(kafka_source).reader_options()
    )
    assert json.loads(options["startingOffsets"]) == {
        "north": {"0": 3, "1": 4, "2": 0, "3": -2}
    }
    assert options["subscribe"] == "north"


def test_text_source_with_custom_delimiter_and_site_in_row_key(spark, tmp_path):
    cdn_setting = f'cdn_domains = "{tmp_path}/cdn_domains.parquet"'
    env = StreamingTestEnv(
        spark, tmp_path, cdn_setting, kind="text", bottom='delimiter = "\\t"'
    )
    cdn_line = line(domain="www.example.com.examplecdn.net")
    (env.inbox / "resolver.log").write_text(
        cdn_line + "\n" + cdn_line.replace("|", "\t") + "\n"
    )
    key = (
        "01|2024010112|www.example.com.examplecdn.net|example.com|2|192.0.2.1|1|750000"
    )
    assert env.run() == {salt_key(key): 1}


def test_malformed_pattern_fails_at_startup(spark, tmp_path):
    env = StreamingTestEnv(
        spark, tmp_path, bottom="field_patterns = ['.*', 'a)(b', '.*', '.*']"
    )
    with pytest.raises(ValueError, match="feed north: pattern 1 is malformed"):
        env.run()


@pytest.mark.parametrize(
    "mistake, complaint",
    [
        ({"top": "batch_secs = 5"}, "batch_secs"),
        ({"kind": "socket"}, "kind must be"),
        ({"bottom": "delimeter = ','"}, "delimeter"),
        ({"bottom": "[[feeds]]\ntopic = 'north'\nprovince = 2"}, "one feed only"),
        ({"bottom": "[export]\ntable = 'totals'"}, "exactly one of"),
        ({"bottom": "[export]\npath = 'cells'"}, "opening_counters or store_is_empty"),
        ({"bottom": "consumer_group = 'old'"}, "no effect without"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(spark, tmp_path, mistake, complaint):
    with pytest.raises(ValueError, match=complaint):
        StreamingTestEnv(spark, tmp_path, **mistake)


def test_example_settings_load():
    settings = load_settings(
        str(Path(__file__).parents[1] / "examples" / "stream.toml")
    )
    assert isinstance(settings.source, KafkaTopics) and isinstance(
        settings.ranges, RangeDatabase
    )
    assert settings.source.reader_options()["subscribe"] == "dns_north,dns_isles"
    assert settings.feeds[1].rules.delimiter == "\t"
