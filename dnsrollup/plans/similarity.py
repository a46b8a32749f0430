"""Exact Jaccard similarity self-join of sets using prefix filtering.

Members of every set are sorted in one global order, by ascending frequency. If two sets need an
overlap of ``n`` to be similar, they must share a member of their *prefixes*: all but their last
``n - 1`` members. Only prefixes are joined, so a member that occurs in nearly every set does not
generate candidate pairs by itself (Xiao et al., "Efficient similarity joins for near duplicate
detection", WWW 2008).

Large sets can share a single prefix member by chance, so prefixes are extended and the required
number of prefix matches (``witnesses``) grows by the same amount (Wang et al., "Can we beat the
prefix filtering?", SIGMOD 2012). Prefixes are never extended over *heavy* members, whose frequency
exceeds the square root of the total number of memberships.

If many sets still share a prefix member, their bucket is split repeatedly on each possible next
common member. Two similar sets stay together in the sub-bucket of the members they share, while
sets that only share a gateway are separated. No bucket is ever dropped.

Sets are represented as one row per member throughout, so there is no limit on set size.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrollup.plans.joins import join_skewed
from dnsrollup.plans.ordering import with_position
from dnsrollup.plans.scratch import materialize

# Number of hash buckets used to order members of similar frequency.
_RANGE_BUCKETS = 1024
_OVERLAP_PER_PREFIX_MATCH = 4
# A bucket is oversized if it generates more than this many pairs per set.
_PAIRS_PER_SET = 4
_MAX_MEMBERS_PER_BUCKET = 4
_SMALLER_SETS_PER_TASK = 1000


def find_similar_sets(
    memberships: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs ``a < b`` with a Jaccard ``similarity`` of at least ``threshold``.

    ``memberships`` must contain distinct ``owner`` and ``member`` rows. Sets smaller than
    ``min_size`` are excluded. The ``shared`` output column is the size of the intersection.
    """
    min_similarity = Fraction(threshold).limit_denominator()
    if not 0 < min_similarity <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    members = _rank_members(materialize(memberships, "memberships"), min_size)
    smaller_members = members.selectExpr("owner AS smaller", "member")
    larger_members = members.selectExpr("owner AS larger", "member")
    candidates = materialize(_candidates(members, min_similarity), "candidates")
    return (
        join_skewed(smaller_members, candidates, ["smaller"])
        .join(larger_members, ["larger", "member"], "left_semi")
        .groupBy("smaller", "larger", "sizes")
        .agg(F.expr("count(*) AS shared"))
        .filter(f"shared >= {_ceil_product_sql(min_similarity, 'sizes - shared')}")
        .selectExpr(
            "least(smaller, larger) AS a",
            "greatest(smaller, larger) AS b",
            "shared",
            "shared / (sizes - shared) AS similarity",
        )
    )


def _rank_members(memberships: DataFrame, min_size: int) -> DataFrame:
    """Rank members by ascending frequency within each set of at least ``min_size`` members.

    ``position`` is the member's rank and ``light`` is the number of non-heavy members in its set.
    """
    owners = (
        memberships.groupBy("owner")
        .count()
        .filter(f"count >= {min_size}")
        .select("owner")
    )
    eligible = join_skewed(memberships, owners, ["owner"])
    binned = join_skewed(
        eligible, eligible.groupBy("member").count(), ["member"]
    ).selectExpr("owner", "member", "floor(log2(count) * 2) AS grade")
    binned = materialize(binned, "graded")
    heavy_cutoff = math.log2(max(binned.count(), 1))
    light_counts = binned.groupBy("owner").agg(
        F.expr(f"count_if(grade < {heavy_cutoff}) AS light")
    )
    range_bucket = F.expr(
        f"grade * {_RANGE_BUCKETS} + pmod(xxhash64(member), {_RANGE_BUCKETS})"
    )
    ranked = with_position(binned, "owner", range_bucket, "member")
    return materialize(join_skewed(ranked, light_counts, ["owner"]), "members")


def _candidates(members: DataFrame, least: Fraction) -> DataFrame:
    """Return the pairs of sets with enough prefix matches to possibly reach the threshold."""
    bucketed = _split_oversized_buckets(_build_prefix_buckets(members, least), members)
    smaller = bucketed.filter("is_smaller").selectExpr("bucket", "first", "entry AS a")
    larger = bucketed.filter("NOT is_smaller").selectExpr("bucket", "entry AS b")
    min_overlap = _ceil_product_sql(least / (1 + least), "a.size + b.size")
    return (
        smaller.join(larger, "bucket")
        .filter(f"a < b AND a.size >= {min_overlap}")
        .filter(
            f"{_in_prefix_sql('a', min_overlap)} AND {_in_prefix_sql('b', min_overlap)}"
        )
        .selectExpr(
            "a.owner AS smaller",
            "b.owner AS larger",
            "a.size + b.size AS sizes",
            f"least({_min_prefix_matches_sql('a', min_overlap)}, {_min_prefix_matches_sql('b', min_overlap)}) AS witnesses",
            "first",
        )
        .groupBy("smaller", "larger", "sizes", "witnesses")
        .agg(F.expr("count(DISTINCT first) AS count"))
        .filter("count >= witnesses")
    )


def _build_prefix_buckets(members: DataFrame, least: Fraction) -> DataFrame:
    """Bucket each set by each prefix member, as both the smaller and the larger side of a pair.

    Sets are only compared within a size class, so the larger side is replicated to every class that
    could contain a similar set. ``spare`` is the number of members the set can still skip, and
    ``sure`` is the overlap guaranteed for a similar pair from any required prefix match onward.
    """
    overlap_as_larger = _ceil_product_sql(least, "entry.size")
    overlap_as_smaller = _ceil_product_sql(least / (1 + least), "2 * entry.size")
    size_class = _size_class_sql("entry.size")
    classes = f"sequence(if(is_smaller, {size_class}, {_size_class_sql('needed')}), {size_class})"
    prefix_matches = _ceil_product_sql(Fraction(1, _OVERLAP_PER_PREFIX_MATCH), "needed")
    return (
        members.selectExpr(
            "member", "struct(group_size AS size, owner, position, light) AS entry"
        )
        .selectExpr(
            "*",
            f"stack(2, true, {overlap_as_smaller}, false, {overlap_as_larger}) AS (is_smaller, needed)",
        )
        .filter(_in_prefix_sql("entry", "needed"))
        .selectExpr("*", f"explode({classes}) AS size_class")
        .selectExpr(
            "xxhash64(size_class, member) AS bucket",
            "member AS first",
            "is_smaller",
            "entry",
            "entry.position AS position",
            f"{_prefix_end_sql('entry', 'needed')} - entry.position AS spare",
            f"needed - {prefix_matches} + 1 AS sure",
        )
    )


def _split_oversized_buckets(bucketed: DataFrame, members: DataFrame) -> DataFrame:
    """Split oversized buckets on one more member per pass, if that more than halves their pairs.

    A bucket that remains oversized contains sets that really are similar. It is salted to
    distribute its pairs across tasks.
    """
    pair_count = "count_if(is_smaller) * count_if(NOT is_smaller)"
    bucketed = materialize(bucketed, "buckets")
    finalized = []
    for depth in range(2, _MAX_MEMBERS_PER_BUCKET + 1):
        is_oversized = (
            f"{pair_count} > greatest({_PAIRS_PER_SET} * count(*), sum(spare + 1))"
        )
        can_split = f"min(sure) FILTER (WHERE is_smaller) >= {depth}"
        oversized = bucketed.groupBy("bucket").agg(
            F.expr(f"{pair_count} AS pairs"),
            F.expr(f"{is_oversized} AND {can_split} AS is_tried"),
        )
        oversized = materialize(
            oversized.filter("is_tried").drop("is_tried"), "crowded"
        )
        if oversized.isEmpty():
            break
        sub_buckets = (
            join_skewed(bucketed, oversized, ["bucket"])
            .selectExpr(
                "*", "entry.owner AS owner", "explode(sequence(0, spare)) AS skipped"
            )
            .withColumn("position", F.expr("position + skipped + 1"))
            .join(members.select("owner", "position", "member"), ["owner", "position"])
            .withColumns(
                {"parent": F.col("bucket"), "spare": F.expr("spare - skipped")}
            )
            .withColumn("bucket", F.xxhash64("parent", "member"))
        )
        sub_buckets = materialize(
            sub_buckets.select(*bucketed.columns, "parent", "pairs"), "parts"
        )
        remaining_pairs = sub_buckets.groupBy("parent", "pairs", "bucket").agg(
            F.expr(f"{pair_count} AS left")
        )
        to_split = remaining_pairs.groupBy("parent", "pairs").agg(
            F.expr("sum(left) AS left")
        )
        to_split = materialize(
            to_split.filter("2 * left < pairs").select("parent"), "split"
        )
        finalized.append(
            join_skewed(bucketed, to_split.toDF("bucket"), ["bucket"], "left_anti")
        )
        bucketed = join_skewed(sub_buckets, to_split, ["parent"], "left_semi").select(
            *bucketed.columns
        )
    return _salt_large_buckets(reduce(DataFrame.unionByName, finalized, bucketed))


def _salt_large_buckets(bucketed: DataFrame) -> DataFrame:
    """Salt the smaller sets in each large bucket and replicate the larger sets to every salt."""
    bucket_sizes = bucketed.filter("is_smaller").groupBy("bucket").count()
    salt_counts = bucket_sizes.selectExpr(
        "bucket", f"count DIV {_SMALLER_SETS_PER_TASK} + 1 AS salts"
    )
    salts_sql = "if(is_smaller, array(pmod(xxhash64(entry.owner), salts)), sequence(0, salts - 1))"
    return (
        join_skewed(bucketed, salt_counts, ["bucket"])
        .selectExpr("*", f"explode({salts_sql}) AS salt")
        .withColumn("bucket", F.xxhash64("bucket", "salt"))
    )


def _ceil_product_sql(factor: Fraction, count: str) -> str:
    """Return SQL that computes ``ceil(factor * count)`` with exact integer arithmetic."""
    return f"((({count}) * {factor.numerator} + {factor.denominator - 1}) DIV {factor.denominator})"


def _size_class_sql(size: str) -> str:
    return f"length(bin({size}))"


def _min_prefix_matches_sql(entry: str, min_overlap: str) -> str:
    """Return SQL for how many of ``min_overlap`` shared members must be in the set's prefix."""
    target_matches = _ceil_product_sql(
        Fraction(1, _OVERLAP_PER_PREFIX_MATCH), min_overlap
    )
    return f"greatest(1, least({target_matches}, {entry}.light - ({entry}.size - {min_overlap})))"


def _prefix_end_sql(entry: str, min_overlap: str) -> str:
    return f"({entry}.size - {min_overlap} + {_min_prefix_matches_sql(entry, min_overlap)})"


def _in_prefix_sql(entry: str, min_overlap: str) -> str:
    return f"{entry}.position <= {_prefix_end_sql(entry, min_overlap)}"
