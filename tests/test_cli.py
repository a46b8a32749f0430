"""Tests for the command-line interface."""

import pytest

from dnsrollup import cli
from dnsrollup.jobs.catalog import all_jobs
from dnsrollup.jobs.reports import top_domains
from dnsrollup.streaming.modes import Live
from tests.support.tables import (
    make_counter_row,
    line,
    messages,
    collect_sorted_rows,
    write_rows,
    write_tables,
)


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    output = capsys.readouterr().out
    assert "recount_day(day)\n    Replace one day" in output
    assert len(output.splitlines()) == 2 * len(all_jobs())


def test_run_passes_parameters_and_saves_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stored_counters=[make_counter_row(), make_counter_row(domain="b.com", count=2)],
    )
    cli.main(
        [
            "run",
            "top_domains",
            "--data",
            data_dir,
            "--set",
            "places=1",
            "--save",
            f"{data_dir}/top",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{data_dir}/top"), "domain") == [
        ("b.com",)
    ]


def test_replay_uses_requested_batch_count(spark, tmp_path):
    data_dir = write_tables(tmp_path, dns_messages=messages([line()] * 4))
    cli.main(
        [
            "run",
            "check_result_sink",
            "--data",
            data_dir,
            "--out",
            data_dir,
            "--batches",
            "2",
        ]
    )
    assert len(list(tmp_path.glob("check_result_sink/correct/batch=*"))) == 2


def test_reports_can_read_dumped_totals(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, dns_messages=messages([line()]), stored_counters=[make_counter_row()]
    )
    cli.main(["run", "merge_counts", "--data", data_dir, "--out", f"{data_dir}/out"])
    cli.main(
        [
            "dump",
            f"{data_dir}/out/merge_counts/counters",
            f"{data_dir}/next/stored_counters.parquet",
        ]
    )
    assert collect_sorted_rows(top_domains(spark, f"{data_dir}/next"), "lookups") == [
        (2,)
    ]


def test_dump_filters_by_day_range_after_compaction(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, dns_messages=messages([line(), line(time="20240102000000")])
    )
    for load_name in "abc":
        cli.main(
            [
                "run",
                "merge_counts",
                "--data",
                data_dir,
                "--out",
                data_dir,
                "--set",
                f"load={load_name}",
            ]
        )
    capsys.readouterr()
    cli.main(["compact", f"{data_dir}/merge_counts/counters"])
    assert len(capsys.readouterr().out.splitlines()) == 2

    cli.main(
        [
            "dump",
            f"{data_dir}/merge_counts/counters",
            f"{data_dir}/dump",
            "--days",
            "20240102..",
        ]
    )
    dump_df = spark.read.parquet(f"{data_dir}/dump")
    assert collect_sorted_rows(dump_df, "day_text", "cnt_text") == [("20240102", "3")]


def test_backfill_accepts_text_log_and_ranges_config(spark, tmp_path):
    data_dir = write_tables(tmp_path, ip_ranges_edited=[(0, 2**32, "7", 750000)])
    (tmp_path / "ranges.toml").write_text(
        f'ranges.path = "{data_dir}/ip_ranges_edited.parquet"'
    )
    (tmp_path / "day.log").write_text(line())
    input_args = [
        "--ranges",
        f"{data_dir}/ranges.toml",
        "--text-log",
        f"{data_dir}/day.log",
        "north",
    ]
    cli.main(
        [
            "run",
            "five_minute_counts",
            "--data",
            data_dir,
            *input_args,
            "--save",
            f"{data_dir}/counts",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/counts"), "user_type", "cnt"
    ) == [("7", 1)]


def test_live_run_applies_config_and_rejects_unsupported_settings(
    spark, tmp_path, monkeypatch, capsys
):
    data_dir = write_tables(tmp_path, ip_ranges_edited=[(0, 2**32, "7", 730000)])
    message_rows = messages([line().replace("|", "\t")], topic="isles") + messages(
        [line()]
    )
    write_rows(tmp_path / "inbox/0.parquet", "dns_messages", message_rows)
    settings = f"""
        output = "{data_dir}/out"
        ranges.path = "{data_dir}/ip_ranges_edited.parquet"
        source = {{ kind = "parquet", path = "{data_dir}/inbox" }}
        feeds = [{{ topic = "isles", province = 730000, delimiter = "\\t" }}]
    """
    (tmp_path / "live.toml").write_text(settings)
    monkeypatch.setattr(
        cli, "Live", lambda source, every_seconds, feeds: Live(source, None, feeds)
    )
    command = [
        "run",
        "late_arrival_counts",
        "--data",
        data_dir,
        "--live",
        f"{data_dir}/live.toml",
    ]
    cli.main([*command, "--save", f"{data_dir}/late"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/late"), "province", "cnt"
    ) == [("730000", 1)]
    assert (tmp_path / "out/late_arrival_counts/checkpoint").exists()

    (tmp_path / "live.toml").write_text(settings + 'opening_counters = "elsewhere"')
    with pytest.raises(SystemExit):
        cli.main(command)
    assert "sets opening_counters" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["--set", "place=1"], "it has: places"),
        (["--out", "tables"], "keeps no tables"),
        (["--batches", "5"], "not a streaming job"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(["run", "top_domains", "--data", "unused", *arguments])
    assert complaint in capsys.readouterr().err
