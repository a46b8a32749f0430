"""URL filtering: allow or block pages by host and path rules, falling back to a term blocklist.

The blocklist is one Aho-Corasick automaton, so each URL is scanned once regardless of term count.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrollup.llm.frames import broadcast_with_code, sanitize_utf8, with_arrow_columns

ALLOW, BLOCK = "allow", "block"

# Terms that on their own indicate adult, gambling, pharmacy spam or piracy sites.
STRICT_TERMS = (
    "camgirl casino casinos cialis hentai keygen porn porno pornography sportsbook viagra warez xxx"
).split()

# Terms that also have benign uses, mapped to their weight toward the blocking threshold.
SOFT_TERMS = {
    **dict.fromkeys(
        "adult bets betting escort jackpot nude pills poker sex spam".split(), 0.75
    ),
    **dict.fromkeys(
        "ads bet cams crack dating payday pharmacy slots torrent track".split(), 0.5
    ),
    **dict.fromkeys(
        "bonus cash cheap click farm free girls hot loans prize win x".split(), 0.25
    ),
}

_VERDICT_SCHEMA = (
    "rule STRING, verdict STRING, strict_hits INT, soft_hits INT, soft_weight DOUBLE"
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str


class TermHits(NamedTuple):
    """Counts of distinct strict and soft terms in a URL, and the total weight of the soft terms."""

    strict_hits: int
    soft_hits: int
    soft_weight: float


class TermBlocklist:
    """Rejects URLs with any strict term, or with soft terms meeting count and weight thresholds.

    Terms match only as whole words, with no letter on either side: ``sex`` does not match
    ``essex``. URLs are percent-decoded and lowercased first, and repeated terms count once.
    """

    def __init__(
        self,
        strict_terms: Iterable[str] = STRICT_TERMS,
        soft_terms: Mapping[str, float] = SOFT_TERMS,
        min_soft_hits: int = 2,
        min_soft_weight: float = 1.0,
    ) -> None:
        self._strict = {term.lower() for term in strict_terms}
        self._weights = {term.lower(): weight for term, weight in soft_terms.items()}
        self._min_soft_hits = min_soft_hits
        self._min_soft_weight = min_soft_weight
        self._automaton = ahocorasick.Automaton()
        for term in self._strict.union(self._weights):
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def hits(self, url: str) -> TermHits:
        text = f" {unquote(url).lower()} "
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        terms = {
            term
            for end_index, term in matches
            if not (
                text[end_index - len(term)].isalpha() or text[end_index + 1].isalpha()
            )
        }
        soft_weights = [self._weights[term] for term in sorted(terms - self._strict)]
        return TermHits(
            len(terms) - len(soft_weights), len(soft_weights), float(sum(soft_weights))
        )

    def rejects(self, hits: TermHits) -> bool:
        has_min_hits = hits.soft_hits >= self._min_soft_hits
        return hits.strict_hits > 0 or (
            has_min_hits and hits.soft_weight >= self._min_soft_weight
        )


class RuleIndex:
    """Finds the longest matching rule, with one lookup per host label."""

    def __init__(self, rules: Iterable[Rule]) -> None:
        self._by_host: dict[str, list[Rule]] = defaultdict(list)
        for rule in rules:
            if rule.verdict not in (ALLOW, BLOCK):
                raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {rule.verdict}")
            self._by_host[rule.host.lower()].append(rule)
        self._longest_host = max(map(len, self._by_host), default=0)

    def longest(self, host: str, path: str) -> Rule | None:
        """Return the longest matching rule. Ties go to the longer host, then to a block rule."""
        # A truncated host is still longer than any rule's host, so a partial label cannot match.
        matches, host = [], host[-self._longest_host - 1 :]
        while host:
            matches += (
                rule
                for rule in self._by_host.get(host, ())
                if path.startswith(rule.path)
            )
            host = host.partition(".")[2]
        return max(matches, key=_precedence, default=None)


def classify_urls(
    pages: DataFrame, rules: Iterable[Rule] = (), blocklist: TermBlocklist | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and term hit columns for each ``url``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with ASCII letters
    lowercased; the path continues to ``?``, ``#`` or the end. A null URL, or one without ``://``,
    has an empty host and path and matches no rule, but its text is still checked against the
    blocklist. The row count is preserved, and existing columns with these names are replaced.
    """
    matchers = RuleIndex(rules), blocklist or TermBlocklist()
    broadcast_matchers = broadcast_with_code(pages, matchers)

    def classify_batch(
        urls: pa.Array, hosts: pa.Array, paths: pa.Array
    ) -> pa.StructArray:
        rows = zip(urls.to_pylist(), hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [_classify_url(*broadcast_matchers.value, *row) for row in rows]
        )

    url = F.coalesce(sanitize_utf8("url"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_pages = pages.withColumns({"host": lowercase_host, "path": path})
    return with_arrow_columns(
        parsed_pages, classify_batch, _VERDICT_SCHEMA, url, "host", "path"
    )


def _classify_url(
    rules: RuleIndex, blocklist: TermBlocklist, url: str, host: str, path: str
) -> dict:
    hits = blocklist.hits(url)
    if rule := rules.longest(host, path):
        return {
            "rule": rule.host + rule.path,
            "verdict": rule.verdict,
            **hits._asdict(),
        }
    return {
        "rule": None,
        "verdict": BLOCK if blocklist.rejects(hits) else ALLOW,
        **hits._asdict(),
    }


def _precedence(rule: Rule) -> tuple[int, int, bool]:
    return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK
