"""Tests for query plan properties that affect execution on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dnsrollup.jobs import counts, delivery, reports
from dnsrollup.plans.joins import broadcast_if_small, join_skewed
from dnsrollup.plans.scratch import materialize, get_shared_root
from dnsrollup.sources.tables import table_path
from dnsrollup.streaming.landing import IngestionStats
from tests.support.plans import configured, get_query_plan

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_count_uses_one_column_pruned_scan_and_one_shuffle(spark, small_tables):
    with configured(spark, NO_AUTOMATIC_BROADCAST):
        plan = get_query_plan(counts.salted_row_keys(spark, small_tables))
    assert count_plan_nodes(plan, "Exchange") == 1 and "partial_count" in plan
    assert (
        count_plan_nodes(plan, "BroadcastHashJoin") == 3
    ), "the province, and two tiers of ranges"
    assert plan.count("ReadSchema: struct<topic:string,log_line:string>") == 1
    assert not re.search(
        r"Condition : .*split\(", plan
    ), "a filter splits the line again"


def test_answer_lists_are_parsed_once(spark, small_tables):
    plan = get_query_plan(reports.answer_ip_hosting(spark, small_tables))
    assert plan.count("array_distinct(") == 1


def test_offset_jobs_prune_log_line_column(spark, small_tables):
    for job in (
        delivery.offset_gaps,
        delivery.resolver_silences,
        delivery.resume_positions,
    ):
        assert "log_line" not in get_query_plan(job(spark, small_tables))


def test_top_n_limit_is_applied_before_shuffle(spark, small_tables):
    assert "row_number(), 10, Partial" in get_query_plan(
        reports.top_domains(spark, small_tables)
    )


@pytest.mark.parametrize(
    "max_rows, max_bytes, broadcasts", [(10, 1e6, 1), (9, 1e6, 0), (10, 9, 0)]
)
def test_broadcast_respects_row_and_byte_limits(
    spark, monkeypatch, max_rows, max_bytes, broadcasts
):
    monkeypatch.setattr("dnsrollup.plans.joins.MAX_BROADCAST_FILE_BYTES", max_bytes)
    with configured(spark, NO_AUTOMATIC_BROADCAST):
        small_df = materialize(spark.range(10), "ten rows")
        joined_df = spark.range(100).join(broadcast_if_small(small_df, max_rows), "id")
        assert (
            count_plan_nodes(get_query_plan(joined_df), "BroadcastHashJoin")
            == broadcasts
        )
        assert joined_df.count() == 10


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    skew_conf = {
        **NO_AUTOMATIC_BROADCAST,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    skewed_df = spark.range(60_000).selectExpr(
        "id", "if(id % 5 = 0, id % 1000, -1) AS key"
    )
    with configured(spark, skew_conf):
        joined_df = join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        means_df = joined_df.groupBy("key").agg(F.expr("sum(id / count)"))
        assert len(means_df.collect()) == 201
        assert "skew=true" in get_query_plan(means_df)


def test_micro_batches_use_adaptive_query_execution(spark, small_tables, tmp_path):
    plans = []

    class IngestionStatsSpy(IngestionStats):
        def add_batch(self, load_name, batch_df):
            plans.append(get_query_plan(batch_df.groupBy("topic").count()))

    IngestionStatsSpy(spark, str(tmp_path)).replay(
        table_path(small_tables, "dns_messages")
    )
    assert len(plans) == 3 and all("AdaptiveSparkPlan" in plan for plan in plans)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1), "one").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
