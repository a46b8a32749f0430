"""Settings for the streaming count job. See ``examples/stream.toml`` for all options."""

from __future__ import annotations

import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from pkgutil import resolve_name
from typing import Any

from dnsrollup.feeds import Feed, LineRules
from dnsrollup.sinks.cells import CellLayout, ClientCellStore
from dnsrollup.sinks.hbase import HBaseClient
from dnsrollup.sources.messages import (
    KafkaTopics,
    MessageFiles,
    MessageSource,
    TextFiles,
)
from dnsrollup.sources.ranges import RangeDatabase, RangeFiles, RangeSource


@dataclass(frozen=True)
class CheckResultSettings:
    """Output path and number of files per batch for valid and invalid raw lines."""

    path: str
    correct_files: int | None = None
    error_files: int | None = None


@dataclass(frozen=True)
class ExportSettings:
    """Export target for totals: either a store ``client`` or a file-backed store at ``path``.

    An export overwrites the store's totals with this job's totals. The job must therefore be
    initialized from the existing totals, unless ``store_is_empty`` declares that there are none.
    """

    layout: CellLayout
    client: ClientCellStore | None = None
    path: str | None = None
    store_is_empty: bool = False


@dataclass(frozen=True)
class PositionSettings:
    """Offset tables used to resume from a stopped deployment."""

    offset_commits: str
    retention_marks: str


@dataclass(frozen=True)
class StreamSettings:
    """Complete configuration for one streaming count job."""

    source: MessageSource
    feeds: tuple[Feed, ...]
    ranges: RangeSource
    output: str
    batch_seconds: int = 300
    opening_counters: str | None = None
    cdn_domains: str | None = None
    check_results: CheckResultSettings | None = None
    export: ExportSettings | None = None
    positions: PositionSettings | None = None

    def __post_init__(self) -> None:
        topics = [feed.topic for feed in self.feeds]
        if len(set(topics)) < len(topics):
            raise ValueError("a topic can have one feed only")
        if self.batch_seconds < 1:
            raise ValueError("batch_seconds must be at least 1")
        if self.export and self.export.store_is_empty == bool(self.opening_counters):
            raise ValueError(
                "an export needs either opening_counters or store_is_empty = true"
            )
        has_custom_groups = any(
            feed.consumer_group != Feed.consumer_group for feed in self.feeds
        )
        if has_custom_groups and not self.positions:
            raise ValueError(
                "consumer_group has no effect without a [positions] section"
            )
        if self.positions and isinstance(self.source, TextFiles):
            raise ValueError(
                "text lines have no offsets, so they cannot start from positions"
            )
        if self.positions and isinstance(self.source, KafkaTopics):
            if self.source.reader_options()["startingOffsets"] != "earliest":
                raise ValueError(
                    "positions decide where to start; leave starting_offsets out"
                )


def load_settings(path: str) -> StreamSettings:
    """Load a TOML settings file. Raise ``ValueError`` for a missing, unknown or invalid option."""
    return _load_toml(path, _parse_settings)


def load_ranges(path: str) -> RangeSource:
    """Load the ``[ranges]`` section of a TOML file, or treat any other path as Parquet ranges."""
    if not path.endswith(".toml"):
        return RangeFiles(path)
    return _load_toml(
        path, lambda ranges, **other_sections: _parse_range_source(**ranges)
    )


def _load_toml(path: str, parse: Callable[..., Any]) -> Any:
    with open(path, "rb") as file:
        try:
            return parse(**tomllib.load(file))
        except (TypeError, ValueError) as error:
            raise ValueError(f"{path}: {error}") from error


def _parse_settings(
    source: Mapping[str, Any],
    feeds: list[Mapping[str, Any]],
    ranges: Mapping[str, Any],
    check_results: Mapping[str, Any] | None = None,
    export: Mapping[str, Any] | None = None,
    positions: Mapping[str, str] | None = None,
    **plain: Any,
) -> StreamSettings:
    parsed_feeds = tuple(_parse_feed(**feed) for feed in feeds)
    return StreamSettings(
        source=_parse_message_source([feed.topic for feed in parsed_feeds], **source),
        feeds=parsed_feeds,
        ranges=_parse_range_source(**ranges),
        check_results=CheckResultSettings(**check_results) if check_results else None,
        export=_parse_export_settings(**export) if export else None,
        positions=PositionSettings(**positions) if positions else None,
        **plain,
    )


def _parse_feed(
    topic: str,
    province: str | int,
    consumer_group: str = Feed.consumer_group,
    **rules: Any,
) -> Feed:
    return Feed(topic, str(province), LineRules(**rules), consumer_group)


def _parse_range_source(**options: Any) -> RangeSource:
    return RangeDatabase(**options) if "url" in options else RangeFiles(**options)


def _parse_message_source(
    topics: list[str], kind: str, **options: Any
) -> MessageSource:
    if kind == "kafka":
        return KafkaTopics(topics=topics, **options)
    if kind == "parquet":
        return MessageFiles(**options)
    if kind != "text":
        raise ValueError(
            f"the source's kind must be kafka, parquet or text, not {kind!r}"
        )
    if len(topics) != 1:
        raise ValueError("text files name no topic, so they serve exactly one feed")
    return TextFiles(topic=topics[0], **options)


def _parse_export_settings(
    path: str | None = None,
    hbase: Mapping[str, Any] | None = None,
    connect: str | None = None,
    connections: int | None = None,
    store_is_empty: bool = False,
    **layout: str,
) -> ExportSettings:
    if [path, hbase, connect].count(None) != 2:
        raise ValueError("an export needs exactly one of path, hbase and connect")
    if path:
        return ExportSettings(
            CellLayout(**layout), path=path, store_is_empty=store_is_empty
        )
    client_factory = resolve_name(connect) if connect else partial(HBaseClient, **hbase)
    store = ClientCellStore(client_factory, connections=connections)
    return ExportSettings(
        CellLayout(**layout), client=store, store_is_empty=store_is_empty
    )
