"""Normalize queried domain names and extract registered domains.

A *suffix run* is a sequence of consecutive suffix labels, such as ``com.cn``. The first label of
a domain is never treated as a suffix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DOMAIN_LENGTH = 256

# Public suffix labels under which domains are registered.
SUFFIX_LABELS = """
    aero am arpa asia biz cc cd cm cn co com coop de dj edu es fm fr gov hk hu idv im in info io
    jobs jp la lu ly me mil mobi museum mx name net org pro pw sc sg sh so tel tl tm to travel tv
    tw us vc
""".split()

_BLANKS = r"[\x00-\x20]*+"
_VALID_NAME = rf"[0-9a-z][0-9a-z.-]{{0,{MAX_DOMAIN_LENGTH - 1}}}(?<=\.[a-z]{{2,4}})"
# The leading length lookahead avoids comparing most labels against the full suffix list.
_SUFFIX = rf"(?![^.]{{{max(map(len, SUFFIX_LABELS)) + 1}}})(?:{'|'.join(SUFFIX_LABELS)})(?![^.])"
_LABEL = r"(?<![^.])[^.]*+"


def clean_domain(raw: Column) -> Column:
    """Lowercase and trim a domain and strip one trailing ``.`` or ``?``; return null if invalid.

    A valid domain starts with a letter or digit, contains only letters, digits, dots and hyphens,
    and ends with a dot followed by two to four letters.
    """
    pattern = F.lit(rf"\A{_BLANKS}({_VALID_NAME})[.?]?{_BLANKS}\z")
    return F.get(F.regexp_extract_all(F.lower(raw), pattern, 1), 0)


def domain_from_first_suffix(domain: Column) -> Column:
    """Return the domain starting one label before its first suffix run; empty if it has none."""
    return F.regexp_extract(domain, rf"(?s){_LABEL}\.{_SUFFIX}.*", 0)


def domain_from_last_suffix(domain: Column) -> Column:
    """Return the domain starting one label before its last suffix run; empty if it has none."""
    return F.regexp_extract(
        domain, rf"(?s)\A(?:.*\.(?!{_SUFFIX}))?([^.]*+\.{_SUFFIX}.*)", 1
    )


def origin_domain(domain: Column) -> Column:
    """Extract the label before the first suffix run plus up to two labels of that run."""
    return F.regexp_extract(domain, rf"{_LABEL}(?:\.{_SUFFIX}){{1,2}}", 0)


def label_count(domain: Column) -> Column:
    """Count the dot-separated labels, including empty ones."""
    return F.size(F.split(domain, r"\."))


def parent_names(domain: Column) -> Column:
    """Return a valid domain and its parents of two or more labels, e.g. ``[b.com, a.b.com]``."""
    return F.transform(
        F.sequence(F.lit(2), label_count(domain)),
        lambda num_labels: F.call_function(
            "substring_index", domain, F.lit("."), -num_labels
        ),
    )
