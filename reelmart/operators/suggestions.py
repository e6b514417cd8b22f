"""The final step of every recommender: selecting each user's top-k scored candidates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.numbering import get_top_k_rows
from reelmart.operators.stacking import union_by_name


def best_unseen(
    candidates: DataFrame, seen: DataFrame, score_agg: Column, k: int
) -> DataFrame:
    """Return each user's top ``k`` unseen candidates as ``(user_id, place, movie_id, score)``.

    ``score_agg`` aggregates the rows per user and movie. ``seen`` goes through the same aggregation,
    which avoids sorting the candidates for an anti-join. Ties are broken by the lower movie id.
    """
    scores = (
        union_by_name(
            [
                candidates,
                seen.select("user_id", "movie_id", F.lit(True).alias("is_seen")),
            ]
        )
        .groupBy("user_id", "movie_id")
        .agg(score_agg.alias("score"), F.max("is_seen").alias("is_seen"))
        .filter(F.col("is_seen").isNull())
    )
    top_k = get_top_k_rows(scores, [F.desc("score"), "movie_id"], k, per=["user_id"])
    return top_k.select("user_id", "place", "movie_id", "score")
