"""Column expressions for counter table keys and cells.

::

    result_key = slot|yyyyMMddHH|domain|site|level|answer_ip|user_type|province
    row_key    = salt|result_key

The salt distributes adjacent slots across servers to avoid hotspots in a sorted key-value store.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dnsrollup.functions.lines import matches

SEPARATOR = "|"
SALT_LENGTH = 8
KEY_FIELDS = (
    "salt",
    "slot",
    "hour",
    "domain",
    "site",
    "level",
    "answer_ip",
    "user_type",
    "province",
)

# Placeholders for the site and level key fields when they are disabled.
NO_SITE = "NULL"
NO_LEVEL = "3"

UNKNOWN_DAY = "unknown"


def result_key(with_site: bool = False) -> Column:
    """Build the composite key from the columns named after its fields."""
    site_cols = (
        ("site", F.col("level").cast("string"))
        if with_site
        else map(F.lit, (NO_SITE, NO_LEVEL))
    )
    return F.concat_ws(
        SEPARATOR,
        "slot",
        "hour",
        "domain",
        *site_cols,
        "answer_ip",
        "user_type",
        "province",
    )


def salted(key: Column) -> Column:
    """Prefix the key with a salt made of the leading hex digits of its MD5 hash."""
    return F.concat(F.substring(F.md5(key), 1, SALT_LENGTH), F.lit(SEPARATOR), key)


def has_valid_salt(row_key: Column) -> Column:
    return row_key == salted(F.substr(row_key, F.lit(SALT_LENGTH + len(SEPARATOR) + 1)))


def split_row_key(row_key: Column) -> Column:
    """Split a row key into its fields, including empty ones."""
    return F.split(row_key, r"\|")


def key_day(row_key: Column) -> Column:
    """Extract the eight-digit day prefix of the key's hour field, or ``unknown`` if absent.

    The result depends only on the key, so a key always maps to the same table partition.
    """
    day_matches = F.regexp_extract_all(
        row_key, F.lit(r"\A[^|]*+\|[^|]*+\|([0-9]{8})"), 1
    )
    return F.coalesce(F.get(day_matches, 0), F.lit(UNKNOWN_DAY))


def key_slot(row_key: Column) -> Column:
    """Combine the key's hour and slot into a time-ordered number, or -1 if unparseable."""
    fields = F.split(row_key, r"\|", KEY_FIELDS.index("domain") + 1)
    digits = F.concat(
        *(F.get(fields, KEY_FIELDS.index(name)) for name in ("hour", "slot"))
    )
    return F.coalesce(digits.try_cast("bigint"), F.lit(-1))


def stored_count(text: Column) -> Column:
    """Parse a count cell as a bigint; return null unless it is 1 to 18 ASCII digits."""
    return F.when(matches(text, "[0-9]{1,18}"), text.try_cast("bigint"))
