"""Tests for jobs with typed input tables, day range filters and large numbers of feeds."""

import re

import pytest

from dnsrollup.jobs import counts, lines, reports, streams, warehouse
from dnsrollup.jobs.inputs import Dataset
from dnsrollup.sources.partitions import Days
from tests.support.compare import assert_matches_reference
from tests.support.plans import get_query_plan
from tests.support.tables import (
    after_noon,
    make_feed_row,
    line,
    messages,
    collect_sorted_rows,
    write_tables,
)

SINGLE_DAY_RANGE = Days("20240228", "20240228")


@pytest.fixture(scope="module")
def typed(spark, small_tables, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("typed"))
    lines.lookup_events(spark, small_tables, output_dir)
    warehouse.warehouse_day_load(spark, small_tables, output_dir)
    return {
        "lookups": f"{output_dir}/lookup_events",
        "facts": f"{output_dir}/warehouse_day_load",
    }


@pytest.mark.parametrize(
    "job", [reports.answer_ip_hosting, reports.retry_rates, reports.peak_slot_load]
)
def test_typed_and_raw_tables_produce_same_results(spark, small_tables, typed, job):
    result_df = job(spark, Dataset(small_tables, **typed))
    assert not re.search("log_line|md5", get_query_plan(result_df))
    assert_matches_reference(result_df, job.__name__, small_tables)


@pytest.mark.parametrize("job", [reports.site_daily_traffic, reports.top_domains])
def test_day_range_prunes_partitions(spark, small_tables, typed, job):
    result_df = job(spark, Dataset(small_tables, days=SINGLE_DAY_RANGE, **typed))
    expected = collect_sorted_rows(SINGLE_DAY_RANGE.select(job(spark, small_tables)))

    assert re.search(
        r"PartitionFilters: .*day#\d+ >= 20240228", get_query_plan(result_df)
    )
    assert expected and collect_sorted_rows(result_df) == expected
    assert (
        collect_sorted_rows(job(spark, Dataset(small_tables, days=SINGLE_DAY_RANGE)))
        == expected
    )


def test_arrival_day_range_prunes_archive_partitions(spark, tmp_path):
    message_rows = messages(["monday"]) + messages(
        ["tuesday"], 1, after_noon(24 * 3600)
    )
    data_dir = write_tables(tmp_path, dns_messages=message_rows)
    streams.stream_log_archive(spark, data_dir, data_dir)

    for input_dir in (data_dir, f"{data_dir}/stream_log_archive"):
        split_df = lines.split_log_fields(
            spark, Dataset(input_dir, arrival_days=Days("20240102"))
        )
        assert collect_sorted_rows(split_df, "log_line") == [("tuesday",)]
    assert re.search(
        r"PartitionFilters: .*arrival_day#\d+ >= 20240102", get_query_plan(split_df)
    )


@pytest.mark.parametrize(
    "job",
    [counts.salted_row_keys, warehouse.counter_table_audit, streams.log_stream_source],
)
def test_unsupported_day_filter_is_rejected(spark, small_tables, job):
    with pytest.raises(ValueError, match="days"):
        job(spark, Dataset(small_tables, days=SINGLE_DAY_RANGE))


def test_supports_large_number_of_feeds(spark, tmp_path):
    settings = [make_feed_row(f"feed{i}", str(i)) for i in range(2, 12_000)] + [
        make_feed_row()
    ]
    data_dir = write_tables(
        tmp_path, job_settings=settings, dns_messages=messages([line()])
    )
    assert collect_sorted_rows(
        counts.countable_records(spark, data_dir), "province"
    ) == [("750000",)]
