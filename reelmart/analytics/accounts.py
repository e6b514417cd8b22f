"""Detection of similar accounts and coordinated rating activity.

To avoid an all-pairs comparison within each movie's audience, candidate pairs are generated from
selective buckets and then verified exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.analytics.affinity import get_user_movie_pairs
from reelmart.functions.dates import utc_day_number
from reelmart.functions.numbers import bit_mask
from reelmart.operators import matching, minhash
from reelmart.operators.cleaning import filter_non_null_ids
from reelmart.operators.overlaps import SearchThresholds, find_overlap_groups
from reelmart.operators.skew import join_lookup
from reelmart.scratch import with_bounded_tasks, materialize

MOVIES_PER_BUCKET = 4


@with_bounded_tasks(fan_out=2)
def similar_users(
    ratings: DataFrame,
    min_similarity: float = 0.5,
    min_movies: int = 10,
    recall: float = 0.98,
) -> DataFrame:
    """Find user pairs whose rated movie sets have Jaccard similarity >= ``min_similarity``.

    All returned metrics are exact. Each true pair is found with probability at least ``recall``.
    """
    user_movies = get_user_movie_pairs(ratings)
    user_groups = materialize(_group_identical_sets(user_movies, min_movies))
    leaders = user_groups.filter(F.col("user_id") == F.col("leader"))
    set_sizes = leaders.select("user_id", "size")
    sets = materialize(join_lookup(user_movies, set_sizes, "user_id"))

    bands = minhash.bands_for_recall(
        recall, MOVIES_PER_BUCKET, min_movies, min_similarity
    )
    buckets = materialize(
        minhash.assign_lsh_buckets(sets, MOVIES_PER_BUCKET, bands).drop("size")
    )
    shared_buckets = materialize(matching.drop_singleton_buckets(buckets, ["bucket"]))
    members = join_lookup(
        shared_buckets, leaders.select("user_id", "size", "parity"), "user_id"
    )
    candidates = materialize(_candidate_pairs(members, min_similarity))
    similarity = F.col("common") / (F.col("size_a") + F.col("size_b") - F.col("common"))
    verified_pairs = (
        matching.compute_exact_overlaps(candidates, sets.drop("size"), set_sizes)
        .select("user_a", "user_b", F.col("common"), similarity.alias("similarity"))
        .filter(F.col("similarity") >= min_similarity)
    )
    return _expand_representative_pairs(verified_pairs, user_groups)


def find_lockstep_groups(
    ratings: DataFrame,
    min_shared: int = 5,
    limits: SearchThresholds = SearchThresholds(),
) -> DataFrame:
    """Find connected components of users who share at least ``min_shared`` actions.

    An action is a distinct combination of movie, rating and day.
    """
    day = utc_day_number("rating_time").alias("day")
    valid_ratings = filter_non_null_ids(ratings, "user_id", "movie_id")
    actions = valid_ratings.select("user_id", "movie_id", "rating", day).distinct()
    members = find_overlap_groups(actions, min_shared, limits)
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_lookup(members, group_sizes, "group_id").select(
        "user_id", "group_id", "group_size"
    )


def _group_identical_sets(user_movies: DataFrame, min_movies: int) -> DataFrame:
    """Group users with identical movie sets as ``(user_id, size, parity, leader, bucket_size)``.

    ``leader`` is the group's representative: its smallest user id. Sets are considered identical if
    their size and 128-bit fingerprint match. ``parity`` is a 64-bit XOR sketch in which each movie
    flips one bit.
    """
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(i), "movie_id")).alias(f"hash_{i}") for i in range(2)
    ]
    parity = F.bit_xor(bit_mask(F.xxhash64("movie_id"))).alias("parity")
    users = user_movies.groupBy("user_id").agg(
        F.count("*").alias("size"), parity, *hashes
    )
    users = materialize(users.filter(F.col("size") >= min_movies))
    fingerprint_cols = ["size", "hash_0", "hash_1"]
    leaders = users.groupBy(*fingerprint_cols).agg(
        F.min("user_id").alias("leader"), F.count("*").alias("bucket_size")
    )
    return join_lookup(users, leaders, fingerprint_cols).drop("hash_0", "hash_1")


def _candidate_pairs(members: DataFrame, min_similarity: float) -> DataFrame:
    """Pair users who share a bucket, pruning pairs that cannot reach ``min_similarity``.

    The difference in set sizes and the Hamming distance between parities are both lower bounds on
    the size of the symmetric difference.
    """
    member, probe = F.col("member"), F.col("probe")
    hamming_distance = F.bit_count(member["parity"].bitwiseXOR(probe["parity"]))
    min_difference = F.greatest(hamming_distance, F.abs(member["size"] - probe["size"]))
    total_size = member["size"] + probe["size"]
    return (
        matching.join_in_tiles(members, members, ["bucket"])
        .filter(member["user_id"] < probe["user_id"])
        .filter(
            (total_size - min_difference) / (total_size + min_difference)
            >= min_similarity
        )
        .select(member["user_id"].alias("user_a"), probe["user_id"].alias("user_b"))
        .distinct()
    )


def _expand_representative_pairs(
    leader_pairs: DataFrame, user_groups: DataFrame
) -> DataFrame:
    """Expand representative pairs to all group members, and add the pairs within each group."""
    metric_cols = ["common", "similarity"]
    group_members = user_groups.select(F.col("leader").alias("user_b"), "user_id")
    target_groups = user_groups.select(
        F.col("user_id").alias("user_a"), "leader", "bucket_size"
    )
    cross_group = leader_pairs.join(target_groups, "user_a").join(
        group_members, "user_b"
    )
    within_group = user_groups.filter(F.col("bucket_size") > 1).withColumns(
        {"common": F.col("size"), "similarity": F.lit(1.0)}
    )
    columns = ["leader", "bucket_size", "user_id", *metric_cols]
    probes = cross_group.select(*columns).unionByName(within_group.select(*columns))
    is_canonical = (F.col("probe.similarity") < 1) | (
        F.col("member.user_id") < F.col("probe.user_id")
    )
    return (
        matching.join_in_tiles(user_groups, probes, ["leader"])
        .filter(is_canonical)
        .select(
            *matching.ordered_pair("member.user_id", "probe.user_id"),
            F.col("probe.common").alias("common_movies"),
            "probe.similarity",
        )
    )
