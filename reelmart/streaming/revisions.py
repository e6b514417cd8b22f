"""Track the latest rating per user and movie in Spark's state store."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numbers import RATING_SUM_TYPE, rating_precedence
from reelmart.operators.cleaning import filter_non_null_ids

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_USER_MOVIE_KEY = ["user_id", "movie_id"]


def compute_score_deltas(ratings: DataFrame) -> DataFrame:
    """Return per-batch ``(movie_id, num_ratings, rating_sum)`` deltas to the latest-rating totals.

    The state for each user-movie key holds the entries from every micro-batch, and a batch updates
    only its own keys. In a stream, ``current_timestamp`` is the batch timestamp, which separates
    current entries from earlier ones. A redelivered event cannot supersede the original rating, so
    event IDs do not need to be kept in state.
    """
    candidates = filter_non_null_ids(ratings, *_USER_MOVIE_KEY).select(
        *_USER_MOVIE_KEY, rating_precedence().alias("latest")
    )
    prior_entries = F.filter(
        "entries", lambda entry: entry["batch_time"] != F.col("batch_time")
    )
    revisions = (
        candidates.mapInArrow(_latest_per_pair, candidates.schema)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*_USER_MOVIE_KEY)
        .agg(F.collect_set(F.struct("batch_time", "latest")).alias("entries"))
        .withColumn("batch_time", F.current_timestamp())
        .withColumns(
            {
                "old": F.array_max(prior_entries["latest"]),
                "new": F.array_max("entries.latest"),
            }
        )
        .filter(~F.col("new").eqNullSafe(F.col("old")))
    )
    # The last two digits of a precedence value encode the rating in tenths.
    old_tenths, new_tenths = (
        F.pmod(F.coalesce(name, F.lit(0)), F.lit(100)) for name in ("old", "new")
    )
    return revisions.select(
        "movie_id",
        F.col("old").isNull().cast("bigint").alias("num_ratings"),
        ((new_tenths - old_tenths) / 10).cast(RATING_SUM_TYPE).alias("rating_sum"),
    )


def _latest_per_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate by user and movie before the shuffle, so a hot key cannot overload one task."""
    for batch in batches:
        aggregated = (
            pa.table(batch)
            .group_by(_USER_MOVIE_KEY, use_threads=False)
            .aggregate([("latest", "max")])
        )
        renamed = aggregated.rename_columns({"latest_max": "latest"})
        yield from renamed.select(batch.schema.names).to_batches()
