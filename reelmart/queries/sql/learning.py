"""Reference SQL for the only model in ``queries.learning`` with an exactly reproducible result."""

from reelmart.queries.sql import shared as s

DEBIASED_MOVIE_SCORES = f"""
    WITH RECURSIVE {s.RATINGS_WITH_IDS_CTE},
    centred AS (SELECT user_id, movie_id, rating - avg(rating) OVER () AS excess FROM known),
    fitted(iteration, movie_id, num_ratings, shift) AS (
        SELECT 1, movie_id, count(*), sum(excess) / (count(*) + 5) FROM centred GROUP BY movie_id
        UNION ALL
        SELECT iteration + 1, movie_id, count(*), sum(excess - shift) / (count(*) + 5)
        FROM centred JOIN (
            SELECT iteration, user_id, sum(excess - shift) / (count(*) + 5) AS shift
            FROM centred JOIN fitted USING (movie_id) WHERE iteration < 10
            GROUP BY iteration, user_id) USING (user_id)
        GROUP BY iteration, movie_id)
    SELECT movie_id, num_ratings, shift + (SELECT avg(rating) FROM known) AS score
    FROM fitted WHERE iteration = 10"""
