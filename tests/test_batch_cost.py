"""Tests that micro-batch I/O stays roughly constant as the day's stored data grows."""

import re

import pytest

from dnsrollup.feeds import Feed
from dnsrollup.operators.sites import SiteRules
from dnsrollup.plans.scratch import materialize
from dnsrollup.sinks.cells import FolderCellStore
from dnsrollup.sources.partitions import SlotRanges
from dnsrollup.streaming.alerts import FloodAlerts
from dnsrollup.streaming.counts import RunningCounts
from dnsrollup.streaming.landing import LogArchive
from dnsrollup.streaming.recovery import FailureRecovery
from dnsrollup.streaming.sessions import ClientSessions
from dnsrollup.streaming.top_sites import SlidingTopSites
from tests.support.plans import configured
from tests.support.stages import count_shuffled_rows
from tests.support.tables import DEFAULT_ROWS, make_df

LINES_PER_HOUR = 3600


def sites(spark):
    return SiteRules(make_df(spark, DEFAULT_ROWS["cdn_domains"], "cdn_domains"))


def exporting_counts(spark, path):
    ranges_df = make_df(spark, DEFAULT_ROWS["ip_ranges"], "ip_ranges")
    store = FolderCellStore(spark, f"{path}/cells")
    return RunningCounts(spark, path, [Feed("north", "1")], ranges_df, cell_store=store)


JOBS = {
    "counts with export": exporting_counts,
    "floods": lambda spark, path: FloodAlerts(spark, path, sites(spark)),
    "top sites": lambda spark, path: SlidingTopSites(spark, path, sites(spark)),
    "recovery": FailureRecovery,
    "sessions": ClientSessions,
    "archive": LogArchive,
}


def log(seconds_df, first_offset=0):
    """Generate one synthetic message per ``id`` (seconds since midnight); half are unanswered."""
    timestamp_expr = (
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, id)"
    )
    field_exprs = "'10.0.0.' || id % 200, 'site' || id % 300 || '.com'"
    return seconds_df.selectExpr(
        "'north' AS topic",
        "0L AS partition_id",
        f"id + {first_offset} AS msg_offset",
        f"{timestamp_expr} AS arrived_at",
        "'rs-1' AS msg_key",
        f"concat_ws('|', {field_exprs}, translate(string({timestamp_expr}), '-: ', ''),"
        " if(id % 2 = 0, ';', '192.0.2.1')) AS log_line",
    )


def count_rows_read_and_written(spark, action):
    """Sum Spark's input and output record metrics over the stages that ``action`` runs."""
    sc = spark.sparkContext
    sc.setJobGroup(str(id(action)), "measured")
    previous_job_ids = set(sc.statusTracker().getJobIdsForGroup(str(id(action))))
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(
        tracker.getJobInfo,
        set(tracker.getJobIdsForGroup(str(id(action)))) - previous_job_ids,
    )
    stages = [
        store.lastStageAttempt(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return sum(stage.inputRecords() + stage.outputRecords() for stage in stages)


@pytest.mark.parametrize("name", JOBS)
def test_batch_with_late_record_does_not_scan_full_day(spark, tmp_path, name):
    def measure_batch_io(stored_hours):
        job = JOBS[name](spark, f"{tmp_path}/{stored_hours}")
        now = stored_hours * 3600
        job.add_batch("day", job.prepare(log(spark.range(0, now, 1, 2))))
        batch_df = log(
            spark.range(now, now + 300, 1, 1).union(spark.range(1, 2, 1, 1)), 10**6
        )
        return count_rows_read_and_written(
            spark, lambda: job.add_batch("next", job.prepare(batch_df))
        )

    assert measure_batch_io(23) - measure_batch_io(5) < 3 * LINES_PER_HOUR


def test_flood_detection_shuffles_low_volume_clients_once(spark, tmp_path):
    job = FloodAlerts(spark, str(tmp_path), sites(spark))
    batch_df = job.prepare(log(spark.range(0, LINES_PER_HOUR, 1, 2)))
    assert (
        count_shuffled_rows(spark, lambda: job.add_batch("hour", batch_df))
        < 1.1 * LINES_PER_HOUR
    )


def test_sparse_slot_filter_stays_below_jit_method_size_limit(spark, capsys):
    sparse_slots_df = spark.range(500).selectExpr("'20240101' AS day", "id * 3 AS slot")
    stored_df = materialize(sparse_slots_df, "slots")
    filtered_df = stored_df.filter(
        SlotRanges.of(stored_df, "day", "slot").cover("slot")
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        filtered_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000 and filtered_df.count() == 500
