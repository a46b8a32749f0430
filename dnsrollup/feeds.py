"""Feed configuration: topic, province, and line parsing and validation rules."""

from __future__ import annotations

from dataclasses import dataclass

# Field indexes in a log line. Additional fields only count toward the minimum field count.
CLIENT, DOMAIN, TIME, ANSWERS = range(4)
NUM_VALIDATED_FIELDS = 4

# Validation patterns for a standard feed's client IP, domain, timestamp and answers.
STANDARD_PATTERNS = (
    r"[0-9]{1,3}(\.[0-9]{1,3}){3}",
    r".+",
    r"[0-9]{10}[0-5][0-9][0-5][0-9]",
    r"[0-9.;]*",
)

# Maps the short province ids allowed in settings to full province codes.
PROVINCE_ALIASES = {"1": "750000"}


@dataclass(frozen=True)
class LineRules:
    """Rules for splitting and validating a log line.

    The delimiter is a literal string of any length. The patterns are Java regular expressions that
    must fully match the first four fields; additional patterns are ignored.
    """

    delimiter: str = "|"
    min_fields: int = NUM_VALIDATED_FIELDS
    field_patterns: tuple[str, ...] = STANDARD_PATTERNS

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "min_fields", max(self.min_fields, NUM_VALIDATED_FIELDS)
        )
        object.__setattr__(
            self, "field_patterns", tuple(self.field_patterns[:NUM_VALIDATED_FIELDS])
        )


STANDARD_RULES = LineRules()


@dataclass(frozen=True)
class Feed:
    """Configuration for one resolver log topic. Province aliases are resolved to their codes."""

    topic: str
    province: str
    rules: LineRules = STANDARD_RULES
    consumer_group: str = "dnsrollup"
    batch_seconds: int = 300

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "province", PROVINCE_ALIASES.get(self.province, self.province)
        )
