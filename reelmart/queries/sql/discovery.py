"""Reference SQL for the queries in ``queries.discovery`` that produce exact results."""

from reelmart.queries.sql import shared as s

_TRANSITIONS_CTE = f"""{s.RATINGS_WITH_IDS_CTE},
    steps AS (
        SELECT source, target, count(*) AS n,
               count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
        FROM (SELECT movie_id AS source,
                     lead(movie_id) OVER (PARTITION BY user_id ORDER BY min(rating_time), movie_id)
                         AS target
              FROM known GROUP BY user_id, movie_id)
        WHERE target IS NOT NULL GROUP BY source, target)"""

_LIKES_CTE = f"{s.RATINGS_WITH_IDS_CTE}, likes AS (SELECT DISTINCT user_id, movie_id FROM known WHERE rating >= 4.0)"

NEXT_MOVIE_TRANSITIONS = f"""
    WITH {_TRANSITIONS_CTE}
    SELECT source AS from_movie_id, target AS to_movie_id, n AS num_users, share
    FROM steps WHERE n >= 5"""

MOVIE_INFLUENCE_RANK = f"""
    WITH RECURSIVE {_TRANSITIONS_CTE},
    ranks(iteration, movie_id, is_dead_end, score) AS (
        SELECT 0, movie_id, movie_id NOT IN (SELECT source FROM steps), 1 / count(*) OVER ()
        FROM (SELECT DISTINCT movie_id FROM known)
        UNION ALL
        SELECT iteration + 1, movie_id, is_dead_end,
               0.85 * coalesce(inflow, 0)
                   + (0.15 + 0.85 * sum(score * CAST(is_dead_end AS INT)) OVER ())
                     / count(*) OVER ()
        FROM ranks
        LEFT JOIN (SELECT target AS movie_id, sum(score * share) AS inflow
                   FROM ranks JOIN steps ON movie_id = source GROUP BY target) USING (movie_id)
        WHERE iteration < 20)
    SELECT movie_id, score FROM ranks WHERE iteration = 20"""

SIMILAR_MOVIES = f"""
    WITH {s.RATINGS_WITH_IDS_CTE},
    audience AS (
        SELECT *, count(*) OVER (PARTITION BY movie_id) AS n
        FROM (SELECT DISTINCT user_id, movie_id FROM known)),
    pairs AS (
        SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS common_users,
               count(*) / (a.n + b.n - count(*)) AS similarity
        FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
        GROUP BY a.movie_id, b.movie_id, a.n, b.n HAVING count(*) >= 5)
    SELECT movie_id, CAST(row_number() OVER w AS INT) AS place,
           similar_movie_id, common_users, similarity
    FROM pairs WINDOW w AS (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id)
    QUALIFY place <= 10"""

ALSO_LIKED_RECOMMENDATIONS = f"""
    WITH {_LIKES_CTE},
    neighbours AS (
        SELECT a.movie_id AS liked, b.movie_id AS partner, count(*) AS strength
        FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
        GROUP BY liked, partner HAVING count(*) >= 5
        QUALIFY row_number() OVER (PARTITION BY liked ORDER BY strength DESC, partner) <= 20),
    scores AS (
        SELECT user_id, partner AS movie_id, CAST(sum(strength) AS BIGINT) AS score
        FROM likes JOIN neighbours ON likes.movie_id = liked GROUP BY user_id, partner)
    SELECT user_id, CAST(row_number() OVER w AS INT) AS place, movie_id, score
    FROM scores ANTI JOIN known USING (user_id, movie_id)
    WINDOW w AS (PARTITION BY user_id ORDER BY score DESC, movie_id) QUALIFY place <= 10"""

FREQUENT_MOVIE_SETS = f"""
    WITH RECURSIVE {_LIKES_CTE},
    singles AS (
        SELECT *, count(*) OVER (PARTITION BY movie_id) AS fans,
               count(DISTINCT user_id) OVER () AS users
        FROM likes QUALIFY fans >= 20 AND 1000 * fans >= users),
    sets(user_id, movies, num_users, users, expected) AS (
        SELECT user_id, [movie_id], fans, users, fans / users FROM singles
        UNION ALL
        SELECT user_id, list_append(movies, movie_id),
               count(*) OVER (PARTITION BY movies, movie_id) AS n,
               sets.users, expected * fans / sets.users
        FROM sets JOIN singles USING (user_id) WHERE movie_id > movies[-1]
        QUALIFY n >= 20 AND 1000 * n >= sets.users)
    SELECT DISTINCT array_to_string(movies, ',') AS movie_ids, CAST(len(movies) AS INT) AS set_size,
           num_users, num_users / users / expected AS lift
    FROM sets WHERE len(movies) > 1"""

LOCKSTEP_ACCOUNT_GROUPS = f"""
    WITH RECURSIVE {s.RATINGS_WITH_IDS_CTE},
    actions AS (SELECT DISTINCT user_id, movie_id, rating, day FROM known),
    links AS (
        SELECT a.user_id, b.user_id AS partner
        FROM actions a JOIN actions b USING (movie_id, rating, day) WHERE a.user_id <> b.user_id
        GROUP BY ALL HAVING count(*) >= 5),
    reached(user_id, other) AS (
        SELECT user_id, user_id FROM links
        UNION SELECT reached.user_id, partner FROM reached JOIN links ON other = links.user_id)
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT user_id, min(other) AS group_id FROM reached GROUP BY user_id)"""
