"""Split raw log lines into fields and validate them."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from dnsrollup.feeds import STANDARD_PATTERNS, TIME, LineRules

_ENDS_IN_OPEN_QUOTE = re.compile(r"(?:\\Q.*?\\E|\\[^Q]|[^\\])*+\\Q", re.DOTALL)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches a Java regex."""
    if _ENDS_IN_OPEN_QUOTE.match(pattern):
        pattern += r"\E"
    if "#" in pattern:
        # Terminate any trailing regex comment so the anchor is not commented out; no-op otherwise.
        pattern += "(?x)\n"
    return text.rlike(rf"\A(?:{pattern})\z")


def split_fields(line: Column, delimiter: str) -> Column:
    """Split a line on a literal delimiter, dropping trailing empty fields.

    An empty line yields one empty field, a delimiter-only line yields none, and null yields null.
    """
    escaped_delimiter = "".join(
        "\\" + char if char in string.punctuation else char for char in delimiter
    )
    fields = F.split(line, escaped_delimiter)
    last_non_empty = F.try_element_at(F.array_remove(fields, ""), F.lit(-1))
    trimmed_length = (
        F.size(fields) + 1 - F.array_position(F.reverse(fields), last_non_empty)
    )
    trimmed_fields = F.slice(
        fields, 1, F.coalesce(trimmed_length.cast("int"), F.lit(0))
    )
    return F.when(line.endswith(delimiter), trimmed_fields).otherwise(fields)


def reject_reason(fields: Column, rules: LineRules) -> Column:
    """Return the first validation rule that fails, or null if the fields are valid.

    Possible reasons are ``too_few_fields``, ``field_0`` to ``field_3``, and ``bad_time`` when a
    permissive time pattern accepts a value without a valid minute.
    """
    reason = F.when(
        fields.isNull() | (F.size(fields) < rules.min_fields), "too_few_fields"
    )
    for position, pattern in enumerate(rules.field_patterns):
        reason = reason.when(
            ~matches(F.get(fields, position), pattern), f"field_{position}"
        )
    if rules.field_patterns[TIME] != STANDARD_PATTERNS[TIME]:
        minute = F.substring(F.get(fields, TIME), 11, 2)
        reason = reason.when(~matches(minute, "[0-5][0-9]"), "bad_time")
    return reason


def field_at(position: int) -> Column:
    """Return the ``fields`` element at ``position``, or null if it is out of bounds."""
    return F.get("fields", position)
