"""Helpers for set similarity joins on users: bucketing, candidate generation and verification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.sieve import sift
from reelmart.operators.skew import join_lookup, prepare_lookup

TILE_USERS = 256


def drop_singleton_buckets(entries: DataFrame, bucket: Sequence[str]) -> DataFrame:
    """Drop buckets with a single entry and add ``bucket_size`` to the remaining entries."""
    bucket_sizes = entries.groupBy(*bucket).agg(F.count("*").alias("bucket_size"))
    shared_buckets, is_small = prepare_lookup(
        bucket_sizes.filter(F.col("bucket_size") > 1)
    )
    if not is_small:
        # Most entries are singletons, so apply a Bloom filter to avoid shuffling them again.
        entries, _ = sift(entries, shared_buckets, bucket)
    return join_lookup(entries, shared_buckets, bucket)


def join_in_tiles(
    members: DataFrame, probes: DataFrame, bucket: Sequence[str]
) -> DataFrame:
    """Join probes to members of the same bucket, returning ``probe`` and ``member`` structs.

    Both sides must have ``user_id`` and ``bucket_size``. Large buckets are salted to spread them
    across tasks: members are split into tiles, and probes are replicated to every tile.
    """
    num_tiles = F.ceil(F.col("bucket_size") / TILE_USERS)

    def prepare_side(df: DataFrame, tile: Column, struct_name: str) -> DataFrame:
        payload_cols = [
            column for column in df.columns if column not in (*bucket, "bucket_size")
        ]
        return df.select(
            *bucket, tile.alias("tile"), F.struct(*payload_cols).alias(struct_name)
        )

    return prepare_side(
        members, F.pmod(F.xxhash64("user_id"), num_tiles), "member"
    ).join(
        prepare_side(probes, F.explode(F.sequence(F.lit(0), num_tiles - 1)), "probe"),
        [*bucket, "tile"],
    )


def ordered_pair(one: Column | str, other: Column | str) -> list[Column]:
    return [F.least(one, other).alias("user_a"), F.greatest(one, other).alias("user_b")]


def compute_exact_overlaps(
    pairs: DataFrame, elements: DataFrame, set_sizes: DataFrame
) -> DataFrame:
    """Add ``size_a``, ``size_b`` and ``common`` to distinct ``(user_a, user_b)`` that overlap.

    ``elements`` holds each user's set as distinct rows, and ``set_sizes`` is ``(user_id, size)``.
    The smaller set is looked up in the larger, so the cost per pair depends only on the smaller.
    """
    for side in "ab":
        pairs = join_lookup(
            pairs, set_sizes.toDF(f"user_{side}", f"size_{side}"), f"user_{side}"
        )
    user_a, user_b = F.col("user_a"), F.col("user_b")
    a_is_smaller = F.col("size_a") <= F.col("size_b")
    return (
        pairs.withColumn("user_id", F.when(a_is_smaller, user_a).otherwise(user_b))
        .join(elements, "user_id")
        .withColumn("user_id", F.when(a_is_smaller, user_b).otherwise(user_a))
        .join(elements, elements.columns)
        .groupBy("user_a", "user_b", "size_a", "size_b")
        .agg(F.count("*").alias("common"))
    )
