"""CLI to list and run jobs, start the streaming count, and maintain counter tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from dnsrollup.jobs.catalog import Job, all_jobs
from dnsrollup.jobs.inputs import Dataset
from dnsrollup.session import build_session
from dnsrollup.settings import load_ranges, load_settings
from dnsrollup.sinks.counters import CounterTable
from dnsrollup.sources.messages import TextFiles
from dnsrollup.sources.partitions import ALL_DAYS, Days
from dnsrollup.sources.ranges import RangeSource
from dnsrollup.streaming.modes import Compact, Live, Mode, Replay
from dnsrollup.streaming.service import run_streams

# Settings supported only by the ``stream`` command.
_COUNTING_SETTINGS = ("opening_counters", "check_results", "export", "positions")


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.action(options)
    except (OSError, ValueError) as error:
        parser.error(str(error))


def parse_job_parameters(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings into keyword arguments using the job's type hints."""
    parsers = _get_parameter_parsers(job)
    parameters = {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        if name not in parsers:
            valid_names = ", ".join(parsers) or "none"
            raise ValueError(
                f"{job.__name__} has no parameter {name!r}; it has: {valid_names}"
            )
        parameters[name] = parsers[name](value)
    return parameters


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dnsrollup", description="DNS log analytics on Spark"
    )
    subparsers = parser.add_subparsers(required=True)
    day_range_kwargs = {"type": _days, "default": ALL_DAYS, "metavar": "FIRST..LAST"}

    subparsers.add_parser("list", help="describe all jobs").set_defaults(action=_list)

    run = subparsers.add_parser("run", help="run one job over a folder of input tables")
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="the folder of the input tables")
    run.add_argument("--out", help="the folder under which the job keeps its tables")
    run.add_argument(
        "--save", help="a new Parquet folder for the result; by default it is shown"
    )
    run.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter"
    )
    add_input = run.add_argument_group(
        "other inputs than those in the folder"
    ).add_argument
    add_input("--ranges", help="IP ranges: in Parquet, or the [ranges] of a TOML file")
    add_input(
        "--text-log",
        nargs=2,
        metavar=("PATH", "TOPIC"),
        help="one feed's log as text files",
    )
    add_input("--lookups", metavar="TABLE", help="the table that lookup_events keeps")
    add_input(
        "--facts", metavar="TABLE", help="the table that warehouse_day_load keeps"
    )
    add_input(
        "--days",
        **day_range_kwargs,
        help="only these days of the lookups or the decoded counters",
    )
    add_input(
        "--arrival-days",
        **day_range_kwargs,
        help="only the messages that arrived on these days",
    )
    streaming_group = run.add_argument_group("streaming jobs")
    add_mode = streaming_group.add_mutually_exclusive_group().add_argument
    add_mode(
        "--batches", type=int, help="replay the archive in about this many batches"
    )
    add_mode(
        "--batch-bytes",
        type=int,
        help="replay it in batches of at most about this size",
    )
    add_mode(
        "--live",
        metavar="SETTINGS",
        help="follow the source and feeds of this settings file",
    )
    add_mode(
        "--compact",
        action="store_true",
        help="merge the loads of a stopped job's tables",
    )
    run.set_defaults(action=_run)

    stream = subparsers.add_parser(
        "stream", help="run the streaming count from a settings file"
    )
    stream.add_argument("settings", help="a TOML file")
    stream.add_argument(
        "--until-caught-up", action="store_true", help="stop when all is read"
    )
    stream.set_defaults(action=_stream)

    dump = subparsers.add_parser(
        "dump", help="write a counter table's totals as stored_counters"
    )
    dump.add_argument(
        "counters", help="the counter table: 'counters' below a job's folder"
    )
    dump.add_argument("target", help="a new Parquet folder")
    dump.add_argument("--days", **day_range_kwargs, help="only the keys of these days")
    dump.set_defaults(action=_dump)

    compact = subparsers.add_parser(
        "compact", help="merge a stopped counter table's loads"
    )
    compact.add_argument(
        "counters", help="the counter table; obsolete folders are printed"
    )
    compact.set_defaults(action=_compact)

    for subparser in (run, stream, dump, compact):
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
    return parser


def _list(options: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        parameters = ", ".join(_get_parameter_parsers(job))
        print(f"{name}({parameters})\n    {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    parameters = parse_job_parameters(job, options.set)
    accepted_parameters = inspect.signature(job).parameters
    data, out_dir, mode = (
        _load_live_config(options) if options.live else _resolve_archive_config(options)
    )
    if out_dir:
        if "out_dir" not in accepted_parameters:
            raise ValueError(
                f"{options.job} keeps no tables; use --save to store its result"
            )
        parameters["out_dir"] = out_dir
    if mode:
        if "mode" not in accepted_parameters:
            raise ValueError(f"{options.job} is not a streaming job")
        parameters["mode"] = mode
    result_df = job(_create_session(options.job, options), data, **parameters)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=False)


def _resolve_archive_config(
    options: argparse.Namespace,
) -> tuple[Dataset, str | None, Mode | None]:
    """Resolve the input dataset, output directory and mode from the CLI options."""
    data = Dataset(
        options.data,
        ranges=load_ranges(options.ranges) if options.ranges else None,
        text_log=TextFiles(*options.text_log) if options.text_log else None,
        lookups=options.lookups,
        facts=options.facts,
        days=options.days,
        arrival_days=options.arrival_days,
    )
    if options.batches is not None:
        return data, options.out, Replay(options.batches)
    if options.batch_bytes is not None:
        return data, options.out, Replay(max_batch_bytes=options.batch_bytes)
    return data, options.out, Compact() if options.compact else None


def _load_live_config(options: argparse.Namespace) -> tuple[Dataset, str, Live]:
    """Load the dataset, output directory and mode from settings, rejecting unsupported ones."""
    settings = load_settings(options.live)
    row_key_settings = ["cdn_domains"] if options.job == "streaming_counts" else []
    for name in (*_COUNTING_SETTINGS, *row_key_settings):
        if getattr(settings, name):
            raise ValueError(
                f"{options.live} sets {name}, which only 'dnsrollup stream' applies"
            )
    if options.out or options.ranges:
        raise ValueError(
            "with --live, the settings file names the output folder and the ranges"
        )
    data, _, _ = _resolve_archive_config(options)
    data = replace(
        data,
        feeds=settings.feeds,
        ranges=settings.ranges,
        cdn_domains=settings.cdn_domains,
    )
    return (
        data,
        settings.output,
        Live(settings.source, settings.batch_seconds, settings.feeds),
    )


def _stream(options: argparse.Namespace) -> None:
    settings = load_settings(options.settings)
    run_streams(
        _create_session("streaming_counts", options), settings, options.until_caught_up
    )


def _dump(options: argparse.Namespace) -> None:
    _open_counter_table("dump", options).as_stored_counters(options.days).write.parquet(
        options.target
    )


def _compact(options: argparse.Namespace) -> None:
    for folder in _open_counter_table("compact", options).compact():
        print(folder)


def _open_counter_table(command: str, options: argparse.Namespace) -> CounterTable:
    table = CounterTable(_create_session(command, options), options.counters)
    if not table.ledger.load_count():
        raise ValueError(f"there are no totals under {options.counters}")
    return table


def _create_session(name: str, options: argparse.Namespace) -> SparkSession:
    return build_session(
        name, settings=dict(setting.split("=", 1) for setting in options.conf)
    )


def _get_parameter_parsers(job: Job) -> dict[str, Callable[[str], object]]:
    """Return a parser for each job parameter that can be set from a string."""
    base_parsers = {
        str: str,
        int: int,
        float: float,
        bool: _boolean,
        RangeSource: load_ranges,
    }
    optional_parsers = {
        param_type | None: parser for param_type, parser in base_parsers.items()
    }
    parsers = {**base_parsers, **optional_parsers, Sequence[int]: _numbers}
    hints = typing.get_type_hints(job)
    return {
        name: parsers[hint]
        for name, hint in hints.items()
        if hint in parsers and name != "out_dir"
    }


def _days(text: str) -> Days:
    """Parse a single day or a ``FIRST..LAST`` range where either bound may be omitted."""
    first, separator, last = text.partition("..")
    return Days(first or None, (last if separator else first) or None)


def _numbers(text: str) -> list[int]:
    return [int(number) for number in text.split(",")]


def _boolean(text: str) -> bool:
    if text not in ("true", "false"):
        raise ValueError(f"expected true or false, not {text!r}")
    return text == "true"
