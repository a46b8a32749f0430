"""Tests for ledger tables, which are written incrementally in named loads."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from dnsrollup.files import HadoopPath
from dnsrollup.sinks import ledger
from dnsrollup.sinks.ledger import Ledger, UpsertTable, merge_by
from dnsrollup.sources.partitions import Days
from tests.support.failures import stopping
from tests.support.tables import make_df, collect_sorted_rows

SCHEMA = "key STRING, day STRING, total BIGINT"


@pytest.fixture
def sums(spark, tmp_path):
    merge = merge_by(["key", "day"], total="sum(total)")
    slot = F.expr("bigint(day)")
    return Ledger(
        spark, str(tmp_path / "sums"), SCHEMA, merge, "day", slot, fold_every=2
    )


@pytest.fixture
def load(spark):
    return lambda *rows: make_df(spark, rows, SCHEMA)


def test_add_is_idempotent_per_load_name(sums, load):
    assert collect_sorted_rows(sums.read()) == []
    for load_name in ("first", "second", "first"):
        assert sums.add(load_name, load(("a", "01", 1)))
    assert collect_sorted_rows(sums.read()) == [("a", "01", 2)]


def test_empty_load_leaves_no_commit_or_files(sums, load):
    assert not sums.add("nothing", load())
    assert not sums.has("nothing")
    assert list(Path(sums.path).glob("*")) == []


def test_failed_load_is_not_committed_and_can_be_retried(sums, load):
    failing_df = load(("a", "01", 1)).selectExpr(
        "key", "day", "raise_error(key) AS total"
    )
    with pytest.raises(SparkRuntimeException):
        sums.add("first", failing_df)
    assert collect_sorted_rows(sums.read()) == []
    sums.add("first", load(("a", "01", 1)))
    assert collect_sorted_rows(sums.read()) == [("a", "01", 1)]


def test_entries_without_commit_marker_are_ignored(sums, load):
    sums.add("first", load(("a", "01", 1)))
    (entry,) = Path(sums.path).glob("entry=*")
    shutil.copytree(
        entry, entry.with_name("entry=000000001-000000001-abandoned-second")
    )
    assert collect_sorted_rows(sums.read()) == [("a", "01", 1)]
    sums.add("second", load(("a", "01", 5)))
    assert collect_sorted_rows(sums.read()) == [("a", "01", 6)]


def test_auto_compaction_preserves_data_and_load_names(sums, load, tmp_path):
    for i in range(7):
        sums.add(f"load-{i}", load(("a", "01", 1), (f"k{i}", f"0{i % 2}", 1)))
    sums.add("load-0", load(("a", "01", 100)))

    rows = collect_sorted_rows(sums.read())
    assert rows == [("a", "01", 7), *((f"k{n}", f"0{n % 2}", 1) for n in range(7))]
    active_entries = {Path(file).parents[1].name for file in sums.read().inputFiles()}
    obsolete_entries = {Path(path).name for path in sums.obsolete_folders()}
    assert len(active_entries) == 3 and not active_entries & obsolete_entries
    assert active_entries | obsolete_entries == {
        entry.name for entry in Path(sums.path).glob("entry=*")
    }


def test_day_range_prunes_partitions(sums, load):
    first_day, second_day = "20240101", "20240102"
    sums.add("history", load(("a", first_day, 1), ("a", second_day, 2)), by_day=True)
    sums.add("fresh", load(("a", first_day, 10), ("b", second_day, 20)))
    # Corrupt this file so the read fails unless its partition is pruned.
    next(Path(sums.path).glob(f"*/part={second_day}/*.parquet")).write_bytes(b"damaged")
    assert collect_sorted_rows(sums.rows(Days(first_day, first_day))) == [
        ("a", first_day, 1),
        ("a", first_day, 10),
    ]


def test_load_spanning_many_days_prunes_partitions_without_losing_rows(sums, load):
    sums.add(
        "first",
        load(("a", "2", 1), ("a", "3", 2), ("a", "2998", 3), ("b", "2", 4)),
        True,
    )
    # Corrupt this file so the read fails unless its partition is pruned.
    next(Path(sums.path).glob("*/part=3/*.parquet")).write_bytes(b"damaged")
    sums.add("second", load(*(("a", str(day), 10) for day in range(0, 3000, 2))))
    assert collect_sorted_rows(sums.touched_by("second", ["key"]), "total") == [
        (10,)
    ] * 1498 + [(11,), (13,)]


def test_commit_marker_pages_are_bounded_and_retain_load_history(
    sums, load, monkeypatch
):
    monkeypatch.setattr(ledger, "REPLACED_MARKERS_PER_PAGE", 2)
    for i in range(10):
        sums.add(f"load-{i}", load(("a", "01", 1)))
        sums.compact()
    sums.add("load-1", load(("a", "01", 100)))

    page_sizes = [
        len(list(page.glob("0*"))) for page in Path(sums.path).glob("_committed*")
    ]
    assert len(page_sizes) > 3 and max(page_sizes) <= 5
    assert collect_sorted_rows(sums.read()) == [("a", "01", 10)]
    assert collect_sorted_rows(sums.touched_by("load-4", ["key"])) == [("a", "01", 5)]


def test_interrupted_compaction_preserves_totals(sums, load):
    for i in range(4):
        sums.add(f"load-{i}", load(("a", "01", 1)))
    with stopping(HadoopPath, "touch"):
        sums.compact()
    assert collect_sorted_rows(sums.read()) == [("a", "01", 4)]

    obsolete_entries = {Path(path).name for path in sums.compact()}
    active_entries = {Path(file).parents[1].name for file in sums.read().inputFiles()}
    assert collect_sorted_rows(sums.read()) == [("a", "01", 4)]
    assert (
        len(active_entries) == 2
        and len(obsolete_entries) == 5
        and not active_entries & obsolete_entries
    )


def test_load_name_with_path_traversal_is_rejected(sums, load):
    with pytest.raises(ValueError, match="load name"):
        sums.add("../elsewhere", load(("a", "01", 1)))


def test_concurrent_writer_is_detected(sums, load):
    sums.add("first", load(("a", "01", 1)))
    (Path(sums.path) / "_committed" / "000000000-000000000-other-rival").touch()
    with pytest.raises(RuntimeError, match="two writers"):
        sums.read()


def test_replaying_old_load_does_not_overwrite_latest_upsert(spark, tmp_path, load):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.put("first", load(("a", "01", 9), ("b", "01", 1)))
    table.put("second", load(("a", None, 2)))
    table.put("first", load(("a", "01", 9), ("b", "01", 1)))
    assert collect_sorted_rows(table.read()) == [("a", None, 2), ("b", "01", 1)]
