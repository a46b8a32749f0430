"""Jobs that load, audit, repair and compact a dump of the counter table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsrollup.functions.keys import key_day
from dnsrollup.jobs.inputs import Data, Inputs, job_folder
from dnsrollup.operators import counters, counting
from dnsrollup.operators.validation import check_lines
from dnsrollup.sinks.tables import (
    filter_accepted,
    replace_partitions,
    overwrite_table,
    with_status,
    write_once,
)
from dnsrollup.sources.partitions import validate_day
from dnsrollup.sources.tables import MESSAGE_ID


def warehouse_day_load(
    spark: SparkSession, data: Data, out_dir: str | None = None, day: str | None = None
) -> DataFrame:
    """Decode the counter table, or one ``day`` of it, into a typed table partitioned by day.

    Invalid rows are quarantined in the same pass with their raw cell values and reject reason.
    Reloading a day overwrites only that day's accepted and quarantined partitions.
    """
    stored_df = Inputs(spark, data).stored_counters()
    key_day_col = key_day(F.col("row_key"))
    if day is not None:
        stored_df = stored_df.filter(key_day_col == validate_day(day))
    raw_cell_exprs = (
        f"nvl2(reject_reason, {name}, NULL) AS {name}"
        for name in ("cnt_text", "day_text")
    )
    decoded_df = counters.decode(stored_df).withColumn("day", key_day_col)
    facts_df = replace_partitions(
        with_status(
            decoded_df.selectExpr(
                *counters.FACT_COLUMNS, "reject_reason", *raw_cell_exprs
            )
        ),
        job_folder(spark, out_dir, "warehouse_day_load"),
        "status",
        "day",
        is_outdated=lambda partition, loaded_days: partition["day"] == day
        or partition["day"] in loaded_days,
    )
    return filter_accepted(facts_df).select(*counters.FACT_COLUMNS)


def counter_table_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Audit the counter table for invalid keys, salts, timestamps, counts and day cells."""
    return counters.find_faults(Inputs(spark, data).stored_counters())


def recount_day(
    spark: SparkSession, data: Data, out_dir: str | None = None, day: str = "20240228"
) -> DataFrame:
    """Recompute one day of the counter table from the log and return the differences.

    Messages are deduplicated before counting. The repair is applied to ``counters``, a copy of the
    table partitioned by the day in the row key, so other days are unaffected.
    """
    inputs = Inputs(spark, data)
    day = validate_day(day)
    folder = job_folder(spark, out_dir, "recount_day")
    stored_df = inputs.stored_counters().withColumn(
        "key_day", key_day(F.col("row_key"))
    )
    write_once(stored_df, f"{folder}/counters", "key_day")

    # Prefilter with a cheap substring match to avoid parsing lines from other days.
    candidates_df = inputs.messages().filter(F.col("log_line").contains(day))
    records_df = counting.get_countable_records(
        check_lines(candidates_df), inputs.address_plan
    )
    deduped_df = records_df.select(*MESSAGE_ID, *counting.DIMENSIONS).distinct()
    recount_df = counting.with_row_keys(
        counting.count_by_slot(deduped_df).filter(F.col("day") == day)
    )
    diff_df = overwrite_table(
        counters.diff_against_recount(
            stored_df.filter(F.col("key_day") == day), recount_df
        ),
        f"{folder}/differences/key_day={day}",
    )
    repaired_df = diff_df.filter("new_cnt IS NOT NULL").selectExpr(
        "row_key",
        "string(new_cnt) AS cnt_text",
        f"'{day}' AS day_text",
        f"'{day}' AS key_day",
    )
    replace_partitions(
        repaired_df,
        f"{folder}/counters",
        "key_day",
        is_outdated=lambda partition, _: partition["key_day"] == day,
    )
    return diff_df


def rekey_counters(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Migrate the counters to row keys that contain the actual site and level.

    Invalid rows are written to ``quarantine``. The job fails if the output total does not reconcile
    with the input total.
    """
    inputs = Inputs(spark, data)
    folder = job_folder(spark, out_dir, "rekey_counters")
    invalid_df = counters.get_invalid_rows(inputs.stored_counters())
    quarantined_df = overwrite_table(invalid_df, f"{folder}/quarantine")
    migrated_df = overwrite_table(
        counters.rekey(inputs.facts(), inputs.sites), f"{folder}/counters"
    )
    missing_count = counters.compute_unaccounted_count(
        inputs.stored_counters(), quarantined_df, migrated_df
    )
    if missing_count:
        raise RuntimeError(
            f"the migrated table under {folder} is off by {-missing_count} lookups"
        )
    return migrated_df


def counter_retention_rollup(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    hours_from: str = "20240221",
    slots_from: str = "20240227",
) -> DataFrame:
    """Roll up totals before ``slots_from`` by hour, and those before ``hours_from`` by day.

    The compacted table is partitioned by day. The job is idempotent, even after an interrupted run,
    because it overwrites whole partitions and does not modify its input.
    """
    facts_df = Inputs(spark, data).facts()
    compacted_df = counters.roll_up(
        facts_df, validate_day(hours_from), validate_day(slots_from)
    )
    folder = job_folder(spark, out_dir, "counter_retention_rollup")
    return replace_partitions(compacted_df, folder, "day").drop("day")
