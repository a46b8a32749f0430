"""Column expressions for client IP addresses and DNS answer lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dnsrollup.functions.lines import matches

NO_ANSWER = "-1"

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_ADDRESS = r"\.".join([_OCTET] * 4)
_LISTED_ADDRESS = rf"(?<![^;]){_ADDRESS}(?![^;])"


def ip_number(text: Column) -> Column:
    """Convert a dotted IP address to a numeric join key, tolerating malformed input.

    Each of the first four octets is taken modulo 256, preserving its sign. Octets that are missing
    or are not 32-bit integers default to 0. An empty string returns -1.
    """
    # Casting trims whitespace, so replace it first to make padded numbers fail the cast.
    octets = F.split(F.regexp_replace(text, r"[^0-9.+-]", "x"), r"\.")
    zero = F.lit(0)
    number = zero.cast("bigint")
    for position in range(4):
        number = number * 256 + F.coalesce(
            F.get(octets, position).try_cast("int") % 256, zero
        )
    return F.when(text == "", -1).when(text.isNotNull(), 0) + number


def is_ipv4_address(text: Column) -> Column:
    """Check whether the string is four dot-separated octets (0-255) without leading zeros."""
    return matches(text, _ADDRESS)


def first_answer(answers: Column) -> Column:
    """Return the first (possibly empty) entry of a ``;``-separated list, or ``-1`` if it has none.

    A single answer is returned unchanged. Lists are trimmed of surrounding whitespace and control
    characters.
    """
    starts_with_digit = (answers >= "0") & (answers < ":")
    return (
        F.when(starts_with_digit, F.substring_index(answers, ";", 1))
        .when(answers == "", NO_ANSWER)
        .when(~answers.contains(";"), answers)
        .when(matches(answers, r"[\x00-\x20]*+;++[\x00-\x20]*+"), NO_ANSWER)
        .otherwise(F.regexp_extract(answers, r"\A[\x00-\x20]*+([^;]*)", 1))
    )


def answer_addresses(answers: Column) -> Column:
    """Extract the distinct valid IPv4 addresses of a ``;``-separated list, in first-seen order."""
    return F.array_distinct(F.regexp_extract_all(answers, F.lit(_LISTED_ADDRESS), 0))


def contains_ipv4_address(answers: Column) -> Column:
    """Check a ``;``-separated list for a valid IPv4 address, stopping at the first match."""
    return answers.rlike(_LISTED_ADDRESS)


def network_prefix(address: Column | str, num_octets: int) -> Column:
    """Return the leading octets of an address, e.g. ``10.1`` for two octets of ``10.1.2.3``."""
    return F.substring_index(address, ".", num_octets)
