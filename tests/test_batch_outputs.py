"""Tests for the batch jobs' persisted outputs and rerun behavior."""

from datetime import datetime, timedelta

import pytest

from dnsrollup.jobs import counts, delivery, lines, ranges, reports, warehouse
from dnsrollup.operators import counters
from dnsrollup.sinks.counters import CounterTable
from dnsrollup.sinks.positions import PositionStore
from dnsrollup.sinks.tables import replace_partitions
from dnsrollup.sources.messages import TextFiles
from tests.support.failures import stopping
from tests.support.plans import configured
from tests.support.stages import collect_stages
from tests.support.tables import (
    NOON,
    after_noon,
    make_counter_row,
    make_feed_row,
    line,
    messages,
    collect_sorted_rows,
    write_tables,
)

NEXT_DAY = NOON + timedelta(days=1)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def tables(tmp_path_factory):
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


def test_backfill_overwrites_only_affected_day_partitions(spark, tables, out):
    data_dir = tables(dns_messages=messages([line(), line(time=NEXT_DAY)]))
    counts.five_minute_counts(spark, data_dir, out)
    backfilled_df = counts.five_minute_counts(
        spark, tables(dns_messages=messages([line()] * 5)), out
    )
    assert collect_sorted_rows(backfilled_df, "day", "cnt") == [
        ("20240101", 5),
        ("20240102", 1),
    ]


def test_backfill_from_text_files_respects_date_range(spark, tables, out, tmp_path):
    times = [NOON, NEXT_DAY, NEXT_DAY, "20370101000000"]
    (tmp_path / "day.log").write_text("".join(line(time=time) + "\n" for time in times))
    source = TextFiles(f"{tmp_path}/day.log", "north")
    counts_df = counts.five_minute_counts(
        spark, tables(), out, "20240102", "20240102", source
    )
    assert collect_sorted_rows(counts_df, "day", "cnt") == [("20240102", 2)]


@pytest.mark.parametrize(
    "job, first_day",
    [
        (counts.five_minute_counts, "sum(cnt) FILTER (WHERE day = '20240101')"),
        (counts.configured_feed_counts, "sum(cnt) FILTER (WHERE hour = '2024010112')"),
        (lines.lookup_events, "count_if(day = '20240101')"),
        (
            reports.approx_distinct_clients,
            "max(lookups) FILTER (WHERE period = '2024010112')",
        ),
    ],
)
def test_late_record_is_added_once_to_completed_day(spark, tables, out, job, first_day):
    monday = messages([line()] * 100)
    tuesday = messages([line(), line(time=NEXT_DAY)], 100, NEXT_DAY)
    totals = [
        job(spark, tables(dns_messages=log), out).selectExpr(first_day).first()[0]
        for log in (monday, tuesday, tuesday, monday + tuesday)
    ]
    assert totals == [100, 101, 101, 101]


def test_partial_log_overwrites_only_explicitly_requested_days(spark, tables, out):
    late_messages = messages([line()], 100, NEXT_DAY)
    counts.five_minute_counts(
        spark, tables(dns_messages=messages([line()] * 100) + late_messages), out
    )
    with pytest.raises(ValueError, match="day 20240101 .* only in part"):
        counts.five_minute_counts(spark, tables(dns_messages=late_messages), out)
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/five_minute_counts"), "cnt"
    ) == [(101,)]

    overwritten_df = counts.five_minute_counts(
        spark, tables(dns_messages=late_messages), out, "20240101", "20240101"
    )
    assert collect_sorted_rows(overwritten_df, "cnt") == [(1,)]


def test_rerun_clears_feed_counts_when_all_its_lines_are_rejected(spark, tables, out):
    log = messages([line()] * 3, topic="a/b: c") + messages([line()], topic="other")
    for min_fields, topic in [(4, None), (9, "a/b: c")]:
        settings = [
            make_feed_row("a/b: c", min_fields=min_fields),
            make_feed_row("other"),
        ]
        data_dir = tables(dns_messages=log, job_settings=settings)
        counts_df = counts.configured_feed_counts(spark, data_dir, out, topic)
    assert collect_sorted_rows(counts_df) == []
    stored_df = spark.read.parquet(f"{out}/configured_feed_counts/counts")
    assert collect_sorted_rows(stored_df, "topic", "cnt") == [("other", 1)]


def test_invalid_feeds_are_reported_without_affecting_valid_feeds(spark, tables, out):
    settings = [
        make_feed_row("good"),
        make_feed_row(
            "java", patterns=[r"[\p{Digit}.]++", ".+", ".+", ".*", "(unused"]
        ),
        make_feed_row("blank", delimiter=""),
        make_feed_row("short", patterns=[".*"] * 3),
        make_feed_row("holed", patterns=[".*", None, ".*", ".*"]),
        make_feed_row("broken", patterns=[".*", ".*)(.*", ".*", ".*"]),
    ]
    log = [row for topic, *_ in settings for row in messages([line()], topic=topic)]
    data_dir = tables(job_settings=settings, dns_messages=log)

    counts_df = counts.configured_feed_counts(spark, data_dir, out)
    assert collect_sorted_rows(counts_df, "topic") == [("good",), ("java",)]
    rejected_df = spark.read.parquet(f"{out}/configured_feed_counts/refused")
    assert collect_sorted_rows(rejected_df, "topic") == [
        ("blank",),
        ("broken",),
        ("holed",),
        ("short",),
    ]

    assert collect_sorted_rows(
        counts.configured_feed_counts(spark, data_dir, out, "java"), "topic"
    ) == [("java",)]
    assert spark.read.parquet(f"{out}/configured_feed_counts/counts").count() == 2
    with pytest.raises(ValueError, match="no settings"):
        counts.configured_feed_counts(spark, data_dir, out, "unknown")


def test_merge_recovers_from_failure_and_is_idempotent_per_load(spark, tables, out):
    data_dir = tables(
        dns_messages=messages([line()] * 2),
        stored_counters=[make_counter_row(count=40)],
    )
    report_columns = ("stored_cnt", "added_cnt", "cnt", "outcome")
    with stopping(CounterTable, "add"):
        counts.merge_counts(spark, data_dir, out)
    for _ in range(2):
        assert collect_sorted_rows(
            counts.merge_counts(spark, data_dir, out), *report_columns
        ) == [(40, 2, 42, "updated")]
    next_load_df = counts.merge_counts(spark, data_dir, out, "next")
    assert collect_sorted_rows(next_load_df, *report_columns) == [
        (42, 2, 44, "updated")
    ]
    stored_df = CounterTable(spark, f"{out}/merge_counts/counters").as_stored_counters()
    assert collect_sorted_rows(stored_df) == [make_counter_row(count=44)]


def test_cell_export_is_idempotent(spark, tables, out):
    data_dir = tables(
        dns_messages=messages([line()]), stored_counters=[make_counter_row(count=40)]
    )
    for _ in range(2):
        cells_df = counts.counter_table_sink(
            spark, data_dir, out, family="d", count_column="n"
        )
        assert collect_sorted_rows(cells_df.drop("row_key")) == [
            ("d", "day", "20240101"),
            ("d", "n", "41"),
        ]


def test_resume_counts_each_message_exactly_once_as_log_grows(spark, tables, out):
    def write_inputs(message_count):
        return tables(
            dns_messages=messages([line()] * message_count),
            offset_commits=[(1, "count_north", "north", 0, 1, NOON)],
            retention_marks=[("north", 0, NOON, 2)],
        )

    with stopping(PositionStore, "save"):
        delivery.resume_from_offsets(spark, write_inputs(5), out)
    added_counts = [
        collect_sorted_rows(
            delivery.resume_from_offsets(spark, write_inputs(9), out), "cnt"
        )
        for _ in range(3)
    ]

    job_dir = f"{out}/resume_from_offsets"
    assert added_counts == [[(3,)], [(4,)], []]
    assert collect_sorted_rows(
        CounterTable(spark, f"{job_dir}/counters").totals(), "cnt"
    ) == [(7,)]
    offsets_df = PositionStore(spark, f"{job_dir}/positions").read()
    assert collect_sorted_rows(offsets_df) == [("count_north", "north", 0, 9)]
    resets_df = spark.read.parquet(f"{job_dir}/resets")
    assert collect_sorted_rows(resets_df, "run", "status", "lost_offsets") == [
        ("run-0", "expired", 1)
    ]


def test_partition_without_committed_offset_is_fully_read_and_reported(
    spark, tables, out
):
    log = messages([line()] * 3) + messages([line()] * 4, 50, partition=1)
    data_dir = tables(
        dns_messages=log + messages([line()], topic="no_settings"),
        offset_commits=[(1, "count_north", "north", 0, 2, NOON)],
    )
    added_counts = [
        collect_sorted_rows(delivery.resume_from_offsets(spark, data_dir, out), "cnt")
        for _ in range(2)
    ]

    job_dir = f"{out}/resume_from_offsets"
    assert added_counts == [[(5,)], []]
    resets_df = spark.read.parquet(f"{job_dir}/resets")
    assert collect_sorted_rows(resets_df, "run", "partition_id", "status") == [
        ("run-0", 1, "unsaved")
    ]
    offsets_df = PositionStore(spark, f"{job_dir}/positions").read()
    assert collect_sorted_rows(offsets_df, "partition_id", "saved_offset") == [
        (0, 3),
        (1, 54),
    ]


def test_offset_audit_is_idempotent(spark, tables, out):
    data_dir = tables(
        dns_messages=messages([None, None]) + messages([None], 70, NEXT_DAY)
    )
    for _ in range(2):
        audit_df = delivery.consumed_offset_ranges(spark, data_dir, out)
        assert collect_sorted_rows(audit_df, "from_offset", "until_offset") == [
            (0, 2),
            (70, 71),
        ]
    offsets_df = PositionStore(spark, f"{out}/consumed_offset_ranges/positions").read()
    assert collect_sorted_rows(offsets_df) == [("count_north", "north", 0, 71)]


def test_offset_audit_preserves_history_and_never_rewinds_offsets(spark, tables, out):
    monday = messages([None] * 3)
    tuesday = messages([None] * 2, 3, NEXT_DAY)
    for log in (monday, tuesday, monday):
        audit_df = delivery.consumed_offset_ranges(spark, tables(dns_messages=log), out)
    assert collect_sorted_rows(audit_df, "from_offset", "until_offset") == [
        (0, 3),
        (3, 5),
    ]
    offsets_df = PositionStore(spark, f"{out}/consumed_offset_ranges/positions").read()
    assert collect_sorted_rows(offsets_df, "saved_offset") == [(5,)]


def test_invalid_log_lines_are_quarantined(spark, tables, out):
    invalid_lines = [line(time="20240230120000"), line(domain="localhost"), None]
    events_df = lines.lookup_events(
        spark, tables(dns_messages=messages([line(), *invalid_lines])), out
    )
    quarantine_df = spark.read.parquet(f"{out}/lookup_events/status=quarantined")
    reasons = ["impossible_time", "invalid_domain", "too_few_fields"]
    assert events_df.count() == 1
    assert collect_sorted_rows(quarantine_df, "reject_reason", "log_line") == list(
        zip(reasons, invalid_lines)
    )


def test_lookup_events_spreads_input_split_across_write_tasks(spark, tables, out):
    data_dir = tables(
        dns_messages=messages(line(time=after_noon(n * 60)) for n in range(4000))
    )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with configured(spark, small_partition_conf):
        stages = collect_stages(
            spark, lambda: lines.lookup_events(spark, data_dir, out)
        )
    (write_stage,) = [stage for stage in stages if stage.outputRecords()]
    assert write_stage.outputRecords() == 4000 and write_stage.numTasks() >= 4


def test_invalid_ip_ranges_are_reported(spark, tables, out):
    data_dir = tables(
        ip_ranges=[(1, 2, "1", 750000), (2, 1, "1", 750000), (1, 2, None, 750000)]
    )
    assert ranges.province_ranges(spark, data_dir, out).count() == 1
    problems = collect_sorted_rows(
        spark.read.parquet(f"{out}/province_ranges/unusable"), "problem"
    )
    assert problems == [("missing_user_type",), ("start_above_end",)]


def test_reload_overwrites_only_requested_day(spark, tables, out):
    initial_rows = [
        make_counter_row(),
        make_counter_row(NEXT_DAY),
        make_counter_row(NEXT_DAY, "b.com", "n/a"),
    ]
    warehouse.warehouse_day_load(spark, tables(stored_counters=initial_rows), out)
    updated_data_dir = tables(
        stored_counters=[make_counter_row(count=7), make_counter_row(NEXT_DAY, count=7)]
    )

    loaded_df = warehouse.warehouse_day_load(
        spark, updated_data_dir, out, day="20240101"
    )

    assert collect_sorted_rows(loaded_df, "day", "cnt") == [
        ("20240101", 7),
        ("20240102", 1),
    ]
    quarantine_df = spark.read.parquet(f"{out}/warehouse_day_load/status=quarantined")
    assert collect_sorted_rows(quarantine_df, "cnt_text", "reject_reason") == [
        ("n/a", "bad_count")
    ]


def test_reloaded_row_is_either_accepted_or_quarantined(spark, tables, out):
    for count, status in [(5, "accepted"), ("n/a", "quarantined"), (6, "accepted")]:
        loaded_df = warehouse.warehouse_day_load(
            spark, tables(stored_counters=[make_counter_row(count=count)]), out
        )
        assert collect_sorted_rows(
            spark.read.parquet(f"{out}/warehouse_day_load"), "status"
        ) == [(status,)]
        assert collect_sorted_rows(loaded_df, "cnt") == [(count,)] * (
            status == "accepted"
        )
    assert (
        collect_sorted_rows(
            warehouse.warehouse_day_load(spark, tables(), out, day="20240101")
        )
        == []
    )


def test_recount_write_failure_preserves_existing_partition(
    spark, tables, out, monkeypatch
):
    def fail_during_write(df, *args, **kwargs):
        failing_df = df.selectExpr(
            "row_key", "string(raise_error('stop')) AS cnt_text", "key_day"
        )
        return replace_partitions(failing_df, *args, **kwargs)

    monkeypatch.setattr(warehouse, "replace_partitions", fail_during_write)
    data_dir = tables(
        stored_counters=[make_counter_row(count=9)], dns_messages=messages([line()])
    )
    with pytest.raises(Exception, match="stop"):
        warehouse.recount_day(spark, data_dir, out, "20240101")
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/recount_day/counters"), "cnt_text"
    ) == [("9",)]


def test_recount_repairs_only_requested_day(spark, tables, out):
    unaffected_rows = [
        make_counter_row(NEXT_DAY, count="n/a"),
        ("odd key", "1", "20240101"),
    ]
    stored_rows = [
        make_counter_row(count=9),
        make_counter_row(domain="gone.com"),
        *unaffected_rows,
    ]
    duplicated_messages = messages([line(), line(domain="new.com")]) * 2
    data_dir = tables(stored_counters=stored_rows, dns_messages=duplicated_messages)

    def recount_and_read(day):
        warehouse.recount_day(spark, data_dir, out, day)
        return collect_sorted_rows(
            spark.read.parquet(f"{out}/recount_day/counters").drop("key_day")
        )

    recounted_rows = [make_counter_row(), make_counter_row(domain="new.com")]
    assert (
        recount_and_read("20240101")
        == recount_and_read("20240101")
        == sorted(recounted_rows + unaffected_rows)
    )
    assert recount_and_read("20240102") == sorted(recounted_rows + unaffected_rows[1:])
    with pytest.raises(ValueError, match="yyyyMMdd"):
        recount_and_read("../2024")


def test_rekey_is_idempotent_and_quarantines_invalid_rows(spark, tables, out):
    stored_rows = [make_counter_row(count=3), ("odd key", "5", None)]
    migrated_rows = collect_sorted_rows(
        warehouse.rekey_counters(spark, tables(stored_counters=stored_rows), out)
    )
    quarantine_df = spark.read.parquet(f"{out}/rekey_counters/quarantine")
    assert collect_sorted_rows(quarantine_df) == [("odd key", "5", None, "bad_shape")]

    exported_rows = [(key, str(count), day) for key, count, day in migrated_rows]
    assert (
        collect_sorted_rows(
            warehouse.rekey_counters(spark, tables(stored_counters=exported_rows))
        )
        == migrated_rows
    )


def test_rekey_fails_on_total_count_mismatch(spark, tables, monkeypatch):
    original_rekey = counters.rekey
    monkeypatch.setattr(
        counters, "rekey", lambda *args: original_rekey(*args).filter("cnt > 3")
    )
    data_dir = tables(
        stored_counters=[make_counter_row(count=3), make_counter_row(NEXT_DAY, count=4)]
    )
    with pytest.raises(RuntimeError, match="off by -3"):
        warehouse.rekey_counters(spark, data_dir)


def test_changing_retention_cutoffs_preserves_total_count(spark, tables, out):
    data_dir = tables(
        stored_counters=[
            make_counter_row(),
            make_counter_row(NOON + timedelta(minutes=5)),
        ]
    )
    warehouse.counter_retention_rollup(spark, data_dir, out, "20240101", "20240101")
    rollup_df = warehouse.counter_retention_rollup(
        spark, data_dir, out, "20240102", "20240102"
    )
    assert collect_sorted_rows(rollup_df, "period_start", "grain", "cnt") == [
        (datetime(2024, 1, 1), "day", 2)
    ]


def test_passive_dns_history_is_idempotent_per_load(spark, tables, out):
    data_dir = tables(
        stored_counters=[make_counter_row(count=4)],
        dns_messages=messages([line(time=NEXT_DAY)]),
    )
    for load_id in ("monday", "monday", "tuesday"):
        history_df = reports.passive_dns_history(spark, data_dir, out, load_id)
    assert collect_sorted_rows(history_df) == [
        ("www.example.com", "192.0.2.1", NOON, NEXT_DAY, 6, False)
    ]
