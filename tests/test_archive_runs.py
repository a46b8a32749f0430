"""Tests for archive deduplication using contiguous offset ranges. All log lines are synthetic."""

import random

from dnsrollup.sinks.tables import overwrite_partitions
from dnsrollup.streaming.landing import LogArchive
from tests.support.plans import configured
from tests.support.stages import count_input_rows, count_shuffled_rows
from tests.support.tables import (
    NOON,
    after_noon,
    make_df,
    messages,
    collect_sorted_rows,
)


def add(job, load_id, rows):
    job.add_batch(load_id, job.prepare(make_df(job.spark, rows, "dns_messages")))


def read_archived_rows(job):
    return collect_sorted_rows(job.read().drop("arrival_day"))


def test_late_duplicate_does_not_trigger_full_slot_scan(spark, tmp_path):
    job = LogArchive(spark, str(tmp_path))
    log = messages(["x"] * 50_001)
    add(job, "first", log[:-1])
    assert (
        count_input_rows(spark, lambda: add(job, "late", [log[31_234], log[-1]]))
        < 10_000
    )
    assert job.read().count() == len(log)


def test_deduplicates_overlapping_batches_with_offset_gaps(spark, tmp_path):
    job = LogArchive(spark, str(tmp_path))
    rng = random.Random(1)
    offsets = [-(2**63), *range(-300, 600), 2**63 - 2, 2**63 - 1]
    log = [
        (topic, partition, offset, after_noon(offset // 7 % 5 * 12_000), "rs-1", "x")
        for topic, partition in [("north", 0), ("north", 1), ("south", 0)]
        for offset in offsets
    ]
    delivered = set()
    for batch_id, sample_fraction in enumerate((0.6, 0.6, 1)):
        batch = [row for row in log * 2 if rng.random() < sample_fraction]
        add(job, f"batch-{batch_id}", batch)
        delivered.update(batch)
        assert read_archived_rows(job) == sorted(delivered)


def test_detects_duplicate_when_previous_offset_is_in_another_slot(spark, tmp_path):
    job = LogArchive(spark, str(tmp_path))
    log = messages("ab") + messages("cd", 2, after_noon(300))
    add(job, "first", log)
    add(job, "again", log[2:])
    assert read_archived_rows(job) == log


def test_deduplicates_against_messages_stored_without_run_lengths(spark, tmp_path):
    job = LogArchive(spark, str(tmp_path))
    log = messages("abcd")
    stored_df = job.prepare(make_df(spark, log[::2], "dns_messages")).selectExpr(
        "*", "'old' AS batch"
    )
    overwrite_partitions(stored_df, job.archive_path, "arrival_day", "batch")
    add(job, "again", log)
    assert read_archived_rows(job) == log


def test_handles_nulls_duplicate_ids_and_empty_batches(spark, tmp_path):
    job = LogArchive(spark, str(tmp_path))
    blank_rows = [("north", 0, 0, NOON, None, None), ("north", 0, 1, NOON, "", "")]
    same_id_rows = messages("a", 2) + messages("b", 2)
    null_id_rows = [
        (None, 0, 0, NOON, "rs-1", "x"),
        ("north", None, 0, NOON, "rs-1", "x"),
    ]
    add(job, "empty", [])
    assert read_archived_rows(job) == []

    add(job, "first", (null_id_rows + blank_rows + same_id_rows + messages("e", 4)) * 2)
    add(job, "again", null_id_rows + blank_rows + messages("cd", 2))
    null_id_duplicates = [row for row in null_id_rows for _ in range(2)]
    assert read_archived_rows(
        job
    ) == null_id_duplicates + blank_rows + same_id_rows + messages("de", 3)


def test_batch_is_shuffled_once_for_deduplication_and_once_for_write(spark, tmp_path):
    job = LogArchive(spark, str(tmp_path))
    log = messages(["x"] * 6000)
    add(job, "first", log[:3000])
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffled_rows(spark, lambda: add(job, "next", log[3000:]))
            < 2.1 * 3000
        )


def test_heavily_duplicated_message_does_not_skew_shuffle(spark, tmp_path):
    job = LogArchive(spark, str(tmp_path))
    log = messages("abc")
    assert (
        count_shuffled_rows(spark, lambda: add(job, "first", log + log[1:2] * 20_000))
        < 1000
    )
    assert read_archived_rows(job) == log
