"""Tests that failure recovery avoids unnecessary shuffles and scans of successful lookups."""

from dnsrollup.streaming.recovery import FailureRecovery
from tests.support.plans import configured
from tests.support.stages import count_input_rows, count_shuffled_rows
from tests.support.tables import (
    after_noon,
    make_df,
    line,
    messages,
    collect_sorted_rows,
)


def test_late_failure_does_not_shuffle_unrelated_successes_in_its_slot(spark, tmp_path):
    job = FailureRecovery(spark, str(tmp_path))
    success_rows = messages(
        line(domain=f"d{i}.com", time=after_noon(9)) for i in range(3000)
    )
    job.add_batch("answered", job.prepare(make_df(spark, success_rows, "dns_messages")))
    failure_rows = messages([line(domain="d7.com", answers=";")], 3000)
    late_df = job.prepare(make_df(spark, failure_rows, "dns_messages"))

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffled_rows(spark, lambda: job.add_batch("late", late_df)) < 100
    assert collect_sorted_rows(job.read(), "domain", "recovered_after") == [
        ("d7.com", 9)
    ]


def test_batch_successes_are_scanned_once(spark, tmp_path):
    job = FailureRecovery(spark, str(tmp_path))
    failure_rows = messages([line(domain="d7.com", answers=";")])
    job.add_batch("failed", job.prepare(make_df(spark, failure_rows, "dns_messages")))
    success_lines = [line(domain=f"d{i}.com", time=after_noon(9)) for i in range(3000)]
    mixed_rows = messages(
        [*success_lines, line(domain="d8.com", time=after_noon(4), answers=";")], 1
    )
    batch_df = job.prepare(make_df(spark, mixed_rows, "dns_messages"))

    assert count_input_rows(
        spark, lambda: job.add_batch("mixed", batch_df)
    ) < 1.5 * len(success_lines)
    assert collect_sorted_rows(job.read(), "domain", "recovered_after") == [
        ("d7.com", 9),
        ("d8.com", 5),
    ]
