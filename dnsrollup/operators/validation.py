"""Parsing and validation of raw log lines, for both batch and streaming DataFrames."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsrollup.feeds import NUM_VALIDATED_FIELDS, STANDARD_RULES, Feed, LineRules
from dnsrollup.functions.lines import reject_reason, split_fields
from dnsrollup.plans.columns import with_computed


def split_lines(
    messages: DataFrame, delimiter: str = STANDARD_RULES.delimiter
) -> DataFrame:
    """Split ``log_line`` into a ``fields`` column, keeping the raw line."""
    return with_computed(messages, fields=split_fields(F.col("log_line"), delimiter))


def check_lines(messages: DataFrame, rules: LineRules = STANDARD_RULES) -> DataFrame:
    """Add ``fields`` and ``reject_reason``, which is null for valid lines."""
    lines = split_lines(messages, rules.delimiter)
    return with_computed(lines, reject_reason=reject_reason(F.col("fields"), rules))


def check_feed_lines(messages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Validate lines like ``check_lines``, using each feed's rules and dropping other topics.

    The log is scanned once, regardless of the number of rule sets.
    """
    topics_by_rules: dict[LineRules, list[str]] = defaultdict(list)
    for feed in feeds:
        topics_by_rules[feed.rules].append(feed.topic)
    topic = F.col("topic")
    feed_messages = messages.filter(topic.isin([feed.topic for feed in feeds]))
    if len(topics_by_rules) <= 1:
        return check_lines(feed_messages, *topics_by_rules)

    def apply_feed_rules(build_expr: Callable[[LineRules], Column]) -> Column:
        cases = [
            F.when(topic.isin(topics), build_expr(rules))
            for rules, topics in topics_by_rules.items()
        ]
        return F.coalesce(*cases)

    line, fields = F.col("log_line"), F.col("fields")
    lines = with_computed(
        feed_messages,
        fields=apply_feed_rules(lambda rules: split_fields(line, rules.delimiter)),
    )
    return with_computed(
        lines,
        reject_reason=apply_feed_rules(lambda rules: reject_reason(fields, rules)),
    )


def filter_valid(checked_lines: DataFrame) -> DataFrame:
    """Return the rows without a reject reason."""
    return checked_lines.filter("reject_reason IS NULL")


def validate_feeds(
    spark: SparkSession, feeds: Sequence[Feed]
) -> tuple[list[Feed], dict[str, str]]:
    """Return the feeds with valid rules, and error messages by topic for the rest."""
    errors = {
        rules: _find_rule_error(spark, rules)
        for rules in {feed.rules for feed in feeds}
    }
    valid_feeds = [feed for feed in feeds if not errors[feed.rules]]
    return valid_feeds, {
        feed.topic: errors[feed.rules] for feed in feeds if errors[feed.rules]
    }


def require_valid_feeds(spark: SparkSession, feeds: Sequence[Feed]) -> None:
    """Raise ``ValueError`` if any feed has invalid rules."""
    _, errors = validate_feeds(spark, feeds)
    if errors:
        raise ValueError(
            "; ".join(f"feed {topic}: {error}" for topic, error in errors.items())
        )


def _find_rule_error(spark: SparkSession, rules: LineRules) -> str | None:
    if not rules.delimiter:
        return "the delimiter is empty"
    if len(rules.field_patterns) < NUM_VALIDATED_FIELDS or None in rules.field_patterns:
        return f"{NUM_VALIDATED_FIELDS} field patterns are needed"
    # Compile in the JVM, where the patterns run: Python's regex syntax differs from Java's.
    compile_pattern = spark.sparkContext._jvm.java.util.regex.Pattern.compile
    for position, pattern in enumerate(rules.field_patterns):
        try:
            compile_pattern(pattern)
        except IllegalArgumentException as error:
            return f"pattern {position} is malformed: {str(error).splitlines()[0]}"
    return None
