"""The four standard rankings: best and worst rated movies, most and least rated genres.

All are computed from per-movie totals, so the catalogue join and genre split run once per movie
rather than once per rating. Ties are broken by ascending movie id or genre.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.numbers import mean_rating, merged_totals
from reelmart.functions.text import split_genres
from reelmart.operators.numbering import get_top_k_rows

RANKING_COLUMNS = ("report", "place", "movie_id", "name", "num_ratings", "avg_rating")


@dataclass(frozen=True)
class RankingRules:
    """Ranking sizes and the minimum number of ratings a movie needs to be ranked."""

    movies: int = 10
    genres: int = 5
    min_ratings: int = 5

    @property
    def movie_reports(self) -> list[str]:
        return [
            f"{prefix}_{self.movies}_movies_by_avg_rating"
            for prefix in ("top", "least")
        ]

    @property
    def genre_reports(self) -> list[str]:
        return [
            f"{prefix}_{self.genres}_genres_by_ratings" for prefix in ("top", "least")
        ]


DEFAULT_RULES = RankingRules()


def filter_min_support(
    totals: DataFrame, min_ratings: int = DEFAULT_RULES.min_ratings
) -> DataFrame:
    """Keep totals with at least ``min_ratings`` ratings and add ``avg_rating``."""
    return totals.filter(F.col("num_ratings") >= min_ratings).withColumn(
        "avg_rating", mean_rating()
    )


def compute_movie_stats(
    totals: DataFrame, movies: DataFrame, min_ratings: int = DEFAULT_RULES.min_ratings
) -> DataFrame:
    return (
        filter_min_support(totals, min_ratings)
        .join(movies, "movie_id")
        .select("movie_id", "title", "num_ratings", "avg_rating")
    )


def aggregate_genre_totals(
    totals: DataFrame, movies: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate totals by genre. A rating counts once for each genre token of its movie."""
    return (
        totals.join(movies, "movie_id")
        .withColumn("genre", F.explode(split_genres("genres")))
        .groupBy(*per, "genre")
        .agg(*merged_totals())
    )


def rank_movies(
    totals: DataFrame,
    movies: DataFrame,
    best: bool,
    rules: RankingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the movies with the highest or lowest rounded average rating."""
    stats = compute_movie_stats(totals, movies, rules.min_ratings)
    order_by = [F.desc("avg_rating") if best else F.asc("avg_rating"), "movie_id"]
    return get_top_k_rows(stats, order_by, rules.movies).select("place", *stats.columns)


def rank_genres(
    totals: DataFrame,
    movies: DataFrame,
    most: bool,
    rules: RankingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the genres with the most or fewest ratings, excluding unrated genres."""
    counts = aggregate_genre_totals(totals, movies).withColumnRenamed(
        "num_ratings", "total_ratings"
    )
    order_by = [F.desc("total_ratings") if most else F.asc("total_ratings"), "genre"]
    return get_top_k_rows(counts, order_by, rules.genres).select(
        "place", "genre", "total_ratings"
    )


def compute_all_rankings(
    totals: DataFrame,
    movies: DataFrame,
    per: Sequence[str],
    rules: RankingRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute all four rankings for each period, with columns ``per`` and ``RANKING_COLUMNS``.

    The query plan does not branch, so ``totals`` is computed once without being cached.
    """
    entries = _entries(totals, movies, per, rules)
    max_rank = max(rules.movies, rules.genres)
    return (
        get_top_k_rows(
            entries, ["sort_key", "movie_id", "name"], max_rank, [*per, "report"]
        )
        .filter(F.col("place") <= F.col("places"))
        .select(*per, *RANKING_COLUMNS)
    )


def find_cutoff_ties(
    totals: DataFrame,
    movies: DataFrame,
    per: Sequence[str],
    rules: RankingRules = DEFAULT_RULES,
) -> DataFrame:
    """Find rankings with a tie at the cutoff and count the tied entries included and excluded."""
    ranking_keys = [*per, "report"]
    num_preceding = F.sum("tied").over(
        Window.partitionBy(ranking_keys).orderBy("sort_key")
    ) - F.col("tied")
    num_included = F.col("places") - F.col("ahead")
    return (
        _entries(totals, movies, per, rules)
        .groupBy(*ranking_keys, "places", "sort_key")
        .agg(F.count("*").alias("tied"))
        .withColumn("ahead", num_preceding)
        .filter((num_included > 0) & (num_included < F.col("tied")))
        .select(
            *ranking_keys,
            F.col("ahead") + 1,
            num_included,
            F.col("tied") - num_included,
        )
        .toDF(*ranking_keys, "first_tied_place", "listed", "left_out")
    )


def _entries(
    totals: DataFrame, movies: DataFrame, per: Sequence[str], rules: RankingRules
) -> DataFrame:
    """Return candidates per ``report``, with its limit ``places`` and an ascending ``sort_key``."""
    is_movie = F.col("movie_id").isNotNull()
    reports = F.when(is_movie, F.lit(rules.movie_reports)).otherwise(
        F.lit(rules.genre_reports)
    )
    metric = F.coalesce((F.col("avg_rating") * 100).cast("bigint"), "num_ratings")
    return (
        _build_ranking_candidates(totals, movies, per, rules)
        .withColumn("avg_rating", F.when(is_movie, mean_rating()))
        .withColumn("places", F.when(is_movie, rules.movies).otherwise(rules.genres))
        .select("*", F.posexplode(reports).alias("from_bottom", "report"))
        .withColumn(
            "sort_key", F.when(F.col("from_bottom") == 1, metric).otherwise(-metric)
        )
    )


def _build_ranking_candidates(
    totals: DataFrame, movies: DataFrame, per: Sequence[str], rules: RankingRules
) -> DataFrame:
    """Return totals by ``name`` for movies with enough ratings and genres (null ``movie_id``)."""
    # Append a null token so the explode emits a row for the movie itself as well as for each genre.
    tokens = F.array_append(F.coalesce(split_genres("genres"), F.array()), None)
    is_movie = F.col("genre").isNull()
    return (
        totals.join(
            movies.select("movie_id", "title", tokens.alias("tokens")), "movie_id"
        )
        .withColumn("genre", F.explode("tokens"))
        .filter(~is_movie | (F.col("num_ratings") >= rules.min_ratings))
        .groupBy(
            *per,
            F.when(is_movie, F.col("movie_id")).alias("movie_id"),
            F.coalesce("genre", "title").alias("name"),
        )
        .agg(*merged_totals())
    )
