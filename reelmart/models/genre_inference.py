"""Genre inference based on the other movies rated by a movie's audience."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.analytics.affinity import get_user_movie_pairs
from reelmart.analytics.genres import movie_genres
from reelmart.operators.numbering import get_top_k_rows
from reelmart.operators.skew import join_lookup
from reelmart.scratch import materialize

# Genre tokens treated as missing labels.
PLACEHOLDER_GENRES = ("", "(unclassified)")

# Total vote weight per user, split evenly across their movies. Integer weights allow a movie's
# own labels to be subtracted without floating-point error.
_VOTES_PER_USER = 1_000_000


def infer_genres(
    ratings: DataFrame, movies: DataFrame, min_users: int = 20
) -> DataFrame:
    """Suggest a genre for each movie with at least ``min_users`` raters.

    Returns ``(movie_id, has_labels, suggested_genre)``. The suggestion is the label whose share
    among the audience's other movies most exceeds its overall share. A movie's own labels are
    excluded from both shares (leave-one-out), so a conflicting suggestion is independent evidence.
    """
    user_movies = get_user_movie_pairs(ratings)
    labels = materialize(
        movie_genres(movies).filter(~F.col("genre").isin(*PLACEHOLDER_GENRES))
    )
    weight = F.ceil(_VOTES_PER_USER / F.count("*")).alias("weight")
    weighted = join_lookup(
        user_movies, user_movies.groupBy("user_id").agg(weight), "user_id"
    )
    movie_stats = materialize(
        weighted.groupBy("movie_id").agg(
            F.count("*").alias("users"), F.sum("weight").alias("own")
        )
    )
    targets = movie_stats.filter(F.col("users") >= min_users).join(
        movies, "movie_id", "left_semi"
    )
    own_votes = (
        labels.join(movie_stats, "movie_id", "left")
        .fillna(0)
        .select("movie_id", "genre", "own")
    )

    user_genre_votes = (
        join_lookup(weighted, labels, "movie_id")
        .groupBy("user_id", "genre")
        .agg(F.sum("weight").alias("votes"))
    )
    target_pairs = join_lookup(
        user_movies, targets.select("movie_id"), "movie_id", "left_semi"
    )
    votes = (
        join_lookup(target_pairs, user_genre_votes, "user_id")
        .groupBy("movie_id", "genre")
        .agg(F.sum("votes").alias("votes"))
    )
    labelled = labels.select("movie_id", F.lit(True).alias("has_labels")).distinct()
    return (
        targets.join(labelled, "movie_id", "left")
        .join(_select_most_distinctive_genre(votes, own_votes), "movie_id", "left")
        .select(
            "movie_id",
            F.col("has_labels").isNotNull().alias("has_labels"),
            F.coalesce("genre", _fallback_genre(own_votes)).alias("suggested_genre"),
        )
    )


def _select_most_distinctive_genre(votes: DataFrame, own_votes: DataFrame) -> DataFrame:
    genre_totals = own_votes.groupBy("genre").agg(F.sum("own").alias("overall"))
    total_votes = own_votes.agg(F.sum("own")).first()[0] or 0
    movie_window = Window.partitionBy("movie_id")
    other_votes = F.col("votes") - F.col("own")
    audience_share = F.try_divide(other_votes, F.sum(other_votes).over(movie_window))
    total_other_votes = total_votes - F.sum("own").over(movie_window)
    overall_share = F.try_divide(F.col("overall") - F.col("own"), total_other_votes)
    scored = (
        join_lookup(votes, genre_totals, "genre")
        .join(own_votes, ["movie_id", "genre"], "left")
        .fillna(0, ["own"])
        .withColumn("excess", audience_share - overall_share)
        .filter(other_votes > 0)
    )
    top_genres = get_top_k_rows(
        scored, [F.desc("excess"), "genre"], 1, per=["movie_id"]
    )
    return top_genres.select("movie_id", "genre")


def _fallback_genre(own_votes: DataFrame) -> Column:
    """Return a genre of the labelled movie with the most votes, excluding the current movie.

    Used when a movie's audience has rated no other labelled movie.
    """
    top_movies = (
        own_votes.groupBy("movie_id", "own")
        .agg(F.min("genre").alias("genre"))
        .orderBy(F.desc("own"), "movie_id")
        .take(2)
    )
    if not top_movies:
        return F.lit(None).cast("string")
    first, second = top_movies[0], top_movies[-1]
    return F.when(F.col("movie_id") == first.movie_id, second.genre).otherwise(
        first.genre
    )
