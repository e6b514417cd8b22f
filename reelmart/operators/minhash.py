"""Locality-sensitive hashing (LSH) of users' movie sets using bottom-k MinHash.

Each band orders the movies by a different hash, and a user's bucket is derived from their first
``k`` movies in that order. With ``k`` independent MinHashes, all of them could select the same
popular movie. Bottom-k requires ``k`` distinct shared movies to collide, which keeps buckets small.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOVIES_PER_SLICE = 20_000


def bands_for_recall(
    recall: float, k: int, min_size: int, min_similarity: float
) -> int:
    """Return the number of bands needed to reach ``recall`` for the worst-case matching pair.

    A pair collides in a band if the first ``k`` movies of its union are all in its intersection.
    This is least likely for the smallest sets at exactly the minimum similarity.
    """
    intersection_size = math.ceil(2 * min_size * min_similarity / (1 + min_similarity))
    union_size = intersection_size / min_similarity
    if intersection_size < k:
        raise ValueError(f"the smallest true pairs share fewer than {k} movies")
    collision_prob = math.prod(
        (intersection_size - i) / (union_size - i) for i in range(k)
    )
    return (
        1
        if collision_prob >= recall
        else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    )


def assign_lsh_buckets(
    user_movies: DataFrame, k: int, bands: int, movies_per_slice: int = MOVIES_PER_SLICE
) -> DataFrame:
    """Return ``(user_id, size, bucket)`` for each band, given ``(user_id, movie_id, size)``.

    Very large sets are first split into slices and pruned to the movies in the bottom ``k`` of at
    least one band. Pruning does not change the resulting buckets.
    """

    @F.arrow_udf("array<bigint>")
    def select_candidates(movie_sets: pa.Array) -> pa.Array:
        movie_ids = movie_sets.flatten().to_numpy()
        candidates = np.hstack(
            [movie_ids[idx] for idx, _ in _iter_bottom_k_hashes(movie_sets, k, bands)]
        )
        return pa.array([np.unique(row) for row in candidates], pa.list_(pa.int64()))

    @F.arrow_udf("array<bigint>")
    def compute_buckets(movie_sets: pa.Array) -> pa.Array:
        hash_sums = [
            hashes.sum(axis=1)
            for _, hashes in _iter_bottom_k_hashes(movie_sets, k, bands)
        ]
        offsets = pa.array(np.arange(len(movie_sets) + 1) * bands, pa.int32())
        return pa.ListArray.from_arrays(
            offsets, np.column_stack(hash_sums).ravel().view(np.int64)
        )

    num_slices = F.ceil(F.col("size") / movies_per_slice)
    movies_agg = F.collect_list("movie_id").alias("movies")
    pruned = (
        user_movies.filter(F.col("size") > movies_per_slice)
        .groupBy("user_id", "size", F.pmod(F.xxhash64("movie_id"), num_slices))
        .agg(movies_agg)
        .select(
            "user_id", "size", F.explode(select_candidates("movies")).alias("movie_id")
        )
    )
    return (
        user_movies.filter(F.col("size") <= movies_per_slice)
        .unionByName(pruned)
        .groupBy("user_id", "size")
        .agg(movies_agg)
        .select("user_id", "size", F.explode(compute_buckets("movies")).alias("bucket"))
    )


def _iter_bottom_k_hashes(
    movie_sets: pa.Array, k: int, bands: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened indices and hashes of each set's bottom ``k`` movies for each band."""
    lengths = movie_sets.value_lengths().to_numpy().astype(np.int64)
    ids, first_indices, inverse = np.unique(
        movie_sets.flatten().to_numpy(), return_index=True, return_inverse=True
    )
    set_offsets = np.repeat(np.arange(len(movie_sets)) * len(ids), lengths)
    take_indices = (lengths.cumsum() - lengths)[:, None] + np.minimum(
        np.arange(k), lengths[:, None] - 1
    )
    base_hashes = _mix64(ids.view(np.uint64))
    for band in range(bands):
        hashes = _mix64(base_hashes + np.uint64(band))
        order = hashes.argsort()
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(ids))
        # Encode (set, rank) as a single integer so that one sort orders all sets.
        bottom_k = order[np.sort(set_offsets + ranks[inverse])[take_indices] % len(ids)]
        yield first_indices[bottom_k], hashes[bottom_k]


def _mix64(words: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    words = (words ^ (words >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    words = (words ^ (words >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return words ^ (words >> np.uint64(31))
