"""Tests for replaying growing archives, regardless of file count or modification times."""

import os

import pytest

from dnsrollup.jobs import streams
from dnsrollup.jobs.inputs import Inputs
from dnsrollup.sources.messages import MessageFiles, TextFiles
from dnsrollup.sources.tables import SCHEMAS, table_path
from dnsrollup.streaming.closed_slots import ClosedSlots
from dnsrollup.streaming.landing import IngestionStats
from dnsrollup.streaming.modes import Compact, Live, Replay
from tests.support.tables import (
    DEFAULT_ROWS,
    after_noon,
    line,
    messages,
    collect_sorted_rows,
    write_rows,
)

DAY = 24 * 3600


class Archive:
    """Input tables with a ``dns_messages`` directory that tests can append files to."""

    def __init__(self, base_dir):
        self.data = str(base_dir)
        self.out = f"{base_dir}/out"
        self.log = base_dir / "dns_messages.parquet"
        self._offsets = 0
        for table_name in set(SCHEMAS) - {"dns_messages"}:
            write_rows(
                table_path(self.data, table_name),
                table_name,
                DEFAULT_ROWS.get(table_name, []),
            )

    def add(self, num_lines, seconds=0, modified=None):
        file = self.log / f"{self._offsets}.parquet"
        rows = messages(
            [line(time=after_noon(seconds))] * num_lines,
            self._offsets,
            after_noon(seconds),
        )
        write_rows(file, "dns_messages", rows)
        self._offsets += num_lines
        if modified is not None:
            os.utime(file, (modified, modified))


@pytest.fixture
def archive(tmp_path):
    return Archive(tmp_path)


@pytest.mark.parametrize("files", [1, 2, 6])
def test_second_replay_ingests_new_files_with_old_mtimes(spark, archive, files):
    for _ in range(files):
        archive.add(6 // files)
    assert collect_sorted_rows(
        streams.streaming_counts(spark, archive.data, archive.out), "cnt"
    ) == [(6,)]
    archive.add(4, modified=1000)
    assert collect_sorted_rows(
        streams.streaming_counts(spark, archive.data, archive.out), "cnt"
    ) == [(10,)]


def test_multi_file_archive_is_replayed_in_place(spark, tmp_path):
    for day in range(6):
        write_rows(
            tmp_path / f"archive/day={day}/0.parquet", "dns_messages", messages(["x"])
        )
    IngestionStats(spark, f"{tmp_path}/out").replay(f"{tmp_path}/archive")

    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/intake"), "messages")
        == [(2,)] * 3
    )
    assert not list(tmp_path.glob("out/replay/**/*.parquet"))


def test_replay_respects_max_batch_bytes_without_copying_small_files(
    spark, archive, tmp_path
):
    for _ in range(5):
        archive.add(1)
    max_file_bytes = max(file.stat().st_size for file in archive.log.iterdir())
    streams.log_stream_source(
        spark, archive.data, archive.out, Replay(1, max_batch_bytes=max_file_bytes)
    )

    assert len(list(tmp_path.glob("out/log_stream_source/intake/entry=*"))) == 5
    assert not list(tmp_path.glob("out/log_stream_source/replay/**/*.parquet"))
    assert (
        streams.log_stream_source(spark, archive.data, archive.out, Compact()).count()
        == 4
    )


def test_slots_close_in_arrival_order_regardless_of_file_order(
    spark, archive, tmp_path
):
    for modified, hour in enumerate([0, 1, 4, 2, 3], 1):
        archive.add(1 + hour, hour * 3600, modified * 1000)
    job = ClosedSlots(spark, archive.out, Inputs(spark, archive.data).address_plan)
    published_df = job.replay(str(archive.log), batches=5)

    assert collect_sorted_rows(published_df, "slot_start", "cnt") == [
        (after_noon(n * 3600), 1 + n) for n in range(5)
    ]
    assert collect_sorted_rows(job.diverted()) == []
    assert len(list(tmp_path.glob("out/published/entry=*"))) == 3


def test_live_run_resumes_after_backfill(spark, archive, tmp_path):
    archive.add(2)
    streams.stream_closed_slots(spark, archive.data, archive.out)
    live_rows = messages([line()], 10, after_noon(60)) + messages(
        [line(time=after_noon(DAY))] * 6, 20, after_noon(DAY)
    )
    live_rows += messages([line(time=after_noon(DAY + 900))], 30, after_noon(DAY + 900))
    write_rows(tmp_path / "inbox/0.parquet", "dns_messages", live_rows)

    live_mode = Live(MessageFiles(f"{tmp_path}/inbox"))
    published_df = streams.stream_closed_slots(
        spark, archive.data, archive.out, live_mode
    )
    assert collect_sorted_rows(published_df, "slot_start", "cnt") == [
        (after_noon(0), 2),
        (after_noon(DAY), 6),
    ]
    diverted_df = spark.read.parquet(f"{archive.out}/stream_closed_slots/diverted")
    assert collect_sorted_rows(diverted_df, "msg_offset", "reason") == [
        (10, "already_published")
    ]
    with pytest.raises(ValueError, match="count twice"):
        streams.stream_closed_slots(
            spark, archive.data, archive.out, Live(MessageFiles(str(archive.log)))
        )


@pytest.mark.parametrize(
    "job", [streams.stream_log_archive, streams.stream_failure_recovery]
)
def test_jobs_requiring_offsets_reject_text_source(spark, archive, tmp_path, job):
    (tmp_path / "text").mkdir()
    (tmp_path / "text/day.log").write_text(f"{line(answers=';')}\n" * 5)
    with pytest.raises(Exception, match="needs messages with offsets"):
        job(
            spark,
            archive.data,
            archive.out,
            Live(TextFiles(f"{tmp_path}/text", "north")),
        )
