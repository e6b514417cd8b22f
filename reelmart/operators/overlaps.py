"""Exact grouping of users by set overlap, without generating all pairs for popular elements.

Users are initially bucketed by element, and only pairs with enough bucket collisions are verified.
Three steps keep the number of collisions proportional to the input size:

1. Prefix filtering drops as many of each user's most frequent elements as possible while
   guaranteeing that matching users still share two others.
2. In a hot bucket, every member is first compared with one hub user. Connected users, such as a
   bot ring, form a component (``family``) and are not paired with each other again.
3. A bucket that is still hot without its largest component is flagged ``is_contested`` and split
   by a second element of each member. Users with too many elements for that are joined directly
   to the bucket's members.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.graphs import connected_components
from reelmart.operators.matching import (
    drop_singleton_buckets,
    compute_exact_overlaps,
    join_in_tiles,
    ordered_pair,
)
from reelmart.operators.numbering import get_top_k_rows
from reelmart.operators.skew import join_lookup
from reelmart.operators.stacking import union_by_name
from reelmart.scratch import materialize


@dataclass(frozen=True)
class SearchThresholds:
    """Bucket and set sizes at which the search switches strategy. They do not affect the result."""

    crowd_users: int = 128
    giant_elements: int = 2000


def find_overlap_groups(
    user_sets: DataFrame, min_shared: int, limits: SearchThresholds = SearchThresholds()
) -> DataFrame:
    """Return ``(user_id, group_id)`` for users who share at least ``min_shared`` elements.

    ``user_sets`` holds distinct, non-null rows of a ``user_id`` and the columns of one element.
    Each group is a connected component of matching pairs, identified by its minimum user id.
    """
    element_cols = [name for name in user_sets.columns if name != "user_id"]
    shared = materialize(drop_singleton_buckets(materialize(user_sets), element_cols))
    entries = shared.select(
        "user_id", F.xxhash64(*element_cols).alias("bucket"), "bucket_size"
    )
    min_collisions = min(min_shared, 2)
    users = materialize(
        _get_eligible_users(entries, min_shared, skipped=min_shared - min_collisions)
    )
    prefix_entries = materialize(
        join_lookup(entries, users, "user_id")
        .filter(F.struct("bucket_size", "bucket") <= F.col("commonest"))
        .select("user_id", "size", "bucket", "bucket_size", F.lit(1).alias("weight"))
    )
    search = _OverlapSearch(
        shared.drop("bucket_size"), users.drop("commonest"), min_shared, limits
    )
    return search.groups(prefix_entries, min_collisions).toDF("user_id", "group_id")


@dataclass
class _OverlapSearch:
    """State of one search, including the components found so far as ``(user_id, family)``.

    Entries are ``(user_id, size, bucket, bucket_size, weight)``, where ``size`` is the user's set
    size and ``weight`` is the number of elements the bucket represents.
    """

    sets: DataFrame
    set_sizes: DataFrame
    min_shared: int
    limits: SearchThresholds
    families: DataFrame | None = None

    def groups(self, entries: DataFrame, min_collisions: int) -> DataFrame:
        members = self._seat(entries)
        pair_dfs = [_match_across_components(members.filter(~F.col("is_contested")))]
        skewed = members.filter("is_contested")
        if not skewed.isEmpty():
            is_large_set = F.col("size") > self.limits.giant_elements
            large_sets = skewed.filter(is_large_set)
            split_entries = _split_buckets(members.filter(~is_large_set))
            split_entries = materialize(
                split_entries.unionByName(large_sets.select(split_entries.columns))
            )
            split_entries = materialize(
                drop_singleton_buckets(split_entries, ["bucket"])
            )
            pair_dfs.append(_match_across_components(self._seat(split_entries)))
            pair_dfs.append(
                _to_ordered_pairs(
                    join_in_tiles(skewed.filter(~is_large_set), large_sets, ["bucket"])
                )
            )
        pair_counts = (
            union_by_name(pair_dfs)
            .groupBy("user_a", "user_b")
            .agg(F.sum("weight").alias("meetings"))
        )
        return self._connect(
            pair_counts.filter(F.col("meetings") >= min_collisions).drop("meetings")
        )

    def _seat(self, entries: DataFrame) -> DataFrame:
        """Add the user's component as ``family``, plus ``is_largest`` and ``is_contested``.

        ``is_largest`` marks the entries in the largest component of a hot bucket.
        """
        hot_entries = entries.filter(F.col("bucket_size") > self.limits.crowd_users)
        if hot_entries.isEmpty():
            default_flags = dict.fromkeys(["is_largest", "is_contested"], F.lit(False))
            return entries.withColumns({"family": F.col("user_id"), **default_flags})
        self.families = materialize(self._connect(_pair_with_hub(hot_entries)))
        members = materialize(
            join_lookup(entries, self.families, "user_id", "left").withColumn(
                "family", F.coalesce("family", "user_id")
            )
        )
        largest_components = (
            members.filter(F.col("bucket_size") > self.limits.crowd_users)
            .groupBy("bucket", "family")
            .agg(F.count("*").alias("users"))
            .groupBy("bucket")
            .agg(F.max(F.struct("users", "family")).alias("largest"))
        )
        num_outside_largest = F.col("bucket_size") - F.coalesce(
            "largest.users", F.lit(0)
        )
        return join_lookup(
            members, materialize(largest_components), "bucket", "left"
        ).select(
            *members.columns,
            F.col("family").eqNullSafe(F.col("largest.family")).alias("is_largest"),
            (num_outside_largest > self.limits.crowd_users).alias("is_contested"),
        )

    def _connect(self, candidates: DataFrame) -> DataFrame:
        """Verify distinct candidate pairs and return the updated connected components."""
        overlaps = compute_exact_overlaps(
            materialize(candidates), self.sets, self.set_sizes
        )
        edges = overlaps.filter(F.col("common") >= self.min_shared).select(
            "user_a", "user_b"
        )
        if self.families is not None:
            edges = edges.union(self.families)
        return connected_components(edges).toDF("user_id", "family")


def _get_eligible_users(entries: DataFrame, min_shared: int, skipped: int) -> DataFrame:
    """Return users with at least ``min_shared`` entries, with their ``size`` and prefix cutoff.

    The cutoff, ``commonest``, is the user's most frequent entry after the top ``skipped``.
    """
    set_sizes = entries.groupBy("user_id").agg(F.count("*").alias("size"))
    order_by = [F.desc("bucket_size"), F.desc("bucket")]
    cutoffs = (
        get_top_k_rows(entries, order_by, skipped + 1, per=["user_id"])
        .filter(F.col("place") > skipped)
        .select("user_id", F.struct("bucket_size", "bucket").alias("commonest"))
    )
    return set_sizes.filter(F.col("size") >= min_shared).join(cutoffs, "user_id")


def _pair_with_hub(hot_entries: DataFrame) -> DataFrame:
    """Pair each member of a hot bucket with one hub user, chosen by hash to avoid bias."""
    hubs = hot_entries.groupBy("bucket").agg(
        F.min_by("user_id", F.xxhash64("user_id")).alias("hub")
    )
    pairs = join_lookup(hot_entries, hubs, "bucket").filter(
        F.col("user_id") != F.col("hub")
    )
    return pairs.select(*ordered_pair("user_id", "hub")).distinct()


def _split_buckets(members: DataFrame) -> DataFrame:
    """Build composite buckets from each ``is_contested`` entry and each other entry of its user."""
    other_entries = members.select(
        "user_id", F.struct("bucket", "is_contested").alias("other")
    )
    return (
        members.filter("is_contested")
        .join(other_entries, "user_id")
        .filter(
            ~F.col("other.is_contested") | (F.col("other.bucket") < F.col("bucket"))
        )
        .select("user_id", "size", F.xxhash64("bucket", "other.bucket"), F.lit(2))
        .toDF("user_id", "size", "bucket", "weight")
    )


def _match_across_components(members: DataFrame) -> DataFrame:
    """Pair users across a bucket's components, excluding the largest from the probe side."""
    matches = join_in_tiles(members, members.filter(~F.col("is_largest")), ["bucket"])
    is_lower_component = F.col("member.family") < F.col("probe.family")
    return _to_ordered_pairs(
        matches.filter(F.col("member.is_largest") | is_lower_component)
    )


def _to_ordered_pairs(matches: DataFrame) -> DataFrame:
    return matches.select(
        *ordered_pair("member.user_id", "probe.user_id"), "member.weight"
    )
