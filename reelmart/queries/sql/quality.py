"""SQL for ``queries.quality``."""

from reelmart.queries.sql import shared as s
from reelmart.queries.sql.trends import RATING_BURSTS


def _build_ranking_changes_sql(new_ratings_sql: str) -> str:
    rankings_sql = s.ranking_reports("year_month")
    return f"""
        WITH {s.CLEAN_RATINGS_CTE}, {s.MOVIES_CTE},
        a AS (WITH chosen AS (SELECT * FROM clean) {rankings_sql}),
        b AS (WITH chosen AS ({new_ratings_sql}) {rankings_sql})
        SELECT year_month, report, coalesce(a.movie_id, b.movie_id) AS movie_id, name,
               a.place AS old_place, b.place AS new_place,
               CASE WHEN a.place IS NULL THEN 'entered' WHEN b.place IS NULL THEN 'left'
                    ELSE 'moved' END AS change
        FROM (SELECT *, concat(movie_id) AS id FROM a) a
        FULL JOIN (SELECT *, concat(movie_id) AS id FROM b) b USING (year_month, report, id, name)
        WHERE a.place IS DISTINCT FROM b.place"""


CHECK_UNIQUE_RATINGS = """
    SELECT user_id, movie_id, rating_timestamp, count(*) AS num_rows,
           count(DISTINCT rating) AS distinct_ratings,
           min(rating) AS min_rating, max(rating) AS max_rating
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating_timestamp IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1"""

RECONCILE_LAYERS = """
    SELECT year_month, outcome, count(*) AS num_rows, count(*) - count(user_id) AS null_users
    FROM (
        SELECT user_id,
               coalesce(strftime(make_timestamp(rating_timestamp * 1000000), '%Y-%m'), 'unknown')
                   AS year_month,
               CASE WHEN rating IS NULL THEN 'null_rating'
                    WHEN rating NOT BETWEEN 0.5 AND 5.0 THEN 'out_of_range'
                    WHEN rating_timestamp IS NULL THEN 'null_time'
                    WHEN movie_id IS NULL THEN 'null_movie'
                    WHEN movie_id IN (SELECT movie_id FROM movies WHERE title IS NOT NULL)
                        THEN 'reportable'
                    ELSE 'unknown_movie' END AS outcome
        FROM ratings)
    GROUP BY ALL"""

ORPHAN_RATINGS = f"""
    WITH {s.CLEAN_RATINGS_CTE}, {s.MOVIES_CTE}
    SELECT movie_id,
           CASE WHEN movie_id IN (SELECT movie_id FROM movies) THEN 'untitled'
                ELSE 'unlisted' END AS reason,
           count(*) AS num_ratings, count(DISTINCT user_id) AS num_users,
           min(rating_time) AS first_time, max(rating_time) AS last_time
    FROM clean ANTI JOIN films USING (movie_id) WHERE movie_id IS NOT NULL
    GROUP BY movie_id"""

PROFILE_STAGING = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS num_rows,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           CAST(min({sql_func}({column})) AS DECIMAL(20, 1)) AS min_value,
           CAST(max({sql_func}({column})) AS DECIMAL(20, 1)) AS max_value
    FROM {table}"""
    for table, column, sql_func in [
        ("movies", "movie_id", ""),
        ("movies", "title", "length"),
        ("movies", "genres", "length"),
        ("ratings", "user_id", ""),
        ("ratings", "movie_id", ""),
        ("ratings", "rating", ""),
        ("ratings", "rating_timestamp", ""),
    ]
)

DUPLICATE_TITLES = f"""
    WITH {s.CLEAN_RATINGS_CTE}, {s.MOVIES_CTE},
    keyed AS (
        SELECT *, trim(regexp_replace(lower(title), '[ \\t\\x{{a0}}]+', ' ', 'g'), ' ') AS match_key
        FROM films)
    SELECT movie_id, title, min(movie_id) OVER w AS group_id, count(*) OVER w AS group_size,
           (SELECT count(*) FROM clean WHERE clean.movie_id = keyed.movie_id) AS num_ratings
    FROM keyed WHERE match_key <> ''
    WINDOW w AS (PARTITION BY match_key) QUALIFY group_size > 1"""

FEED_LATENESS = f"""
    SELECT CAST(received AS DATE) AS received_date, count(DISTINCT event_id) AS num_events,
           count(*) - count(DISTINCT event_id) AS resent_rows,
           count(DISTINCT event_id) FILTER (delay IS NULL) AS undated,
           count(DISTINCT event_id) FILTER (delay < 0) AS ahead,
           count(DISTINCT event_id) FILTER (delay > 3600) AS over_an_hour,
           count(DISTINCT event_id) FILTER (rating_timestamp < epoch(date_trunc('month', received)))
               AS earlier_month,
           max(delay) AS max_delay_seconds
    FROM (SELECT *, {s.RECEIVED_TIME} AS received,
                 epoch_us(received_at) // 1000000 - rating_timestamp AS delay
          FROM rating_feed)
    GROUP BY received_date"""

MONTH_COMPLETENESS = f"""
    WITH {s.FEED_CTE}
    SELECT year_month, count(*) AS num_events,
           count(*) FILTER (received < month_end) / count(*) AS share_after_0d,
           count(*) FILTER (received < month_end + INTERVAL 1 DAY) / count(*) AS share_after_1d,
           count(*) FILTER (received < month_end + INTERVAL 7 DAY) / count(*) AS share_after_7d,
           count(*) FILTER (received < month_end + INTERVAL 30 DAY) / count(*) AS share_after_30d
    FROM (SELECT *, {s.RECEIVED_TIME} AS received,
                 date_trunc('month', day) + INTERVAL 1 MONTH AS month_end
          FROM feed)
    GROUP BY year_month"""

GENRE_LABEL_VARIANTS = f"""
    WITH {s.CLEAN_RATINGS_CTE}, {s.MOVIES_CTE},
    uses AS (
        SELECT {s.EXPLODED_GENRE} AS genre,
               (SELECT count(*) FROM clean WHERE clean.movie_id = films.movie_id) AS n
        FROM films),
    tokens AS (
        SELECT genre, count(*) AS num_uses, CAST(sum(n) AS BIGINT) AS total_ratings,
               trim(regexp_replace(lower(genre), '[ \\t\\x{{a0}}]+', ' ', 'g'), ' ') AS match_key
        FROM uses GROUP BY genre)
    SELECT genre, CASE WHEN match_key <> '' THEN first(genre) OVER w END AS canonical_genre,
           num_uses, total_ratings
    FROM tokens WINDOW w AS (PARTITION BY match_key ORDER BY num_uses DESC, genre)
    QUALIFY genre IS DISTINCT FROM canonical_genre"""

LATE_RATING_RANKING_CHANGES = _build_ranking_changes_sql(
    f"WITH {s.FEED_CTE} SELECT * FROM clean UNION ALL BY NAME SELECT * FROM feed"
)

FLOOD_RANKING_CHANGES = _build_ranking_changes_sql(
    f"""SELECT * FROM clean ANTI JOIN ({RATING_BURSTS}) floods
        ON clean.movie_id = floods.movie_id AND day = rating_date"""
)

REPEAT_RANKING_CHANGES = _build_ranking_changes_sql(
    """SELECT * FROM clean QUALIFY user_id IS NULL OR 1 = row_number() OVER (
           PARTITION BY user_id, movie_id, year_month ORDER BY rating_time DESC, rating DESC)"""
)

RANKING_CUT_TIES = f"""
    WITH {s.CLEAN_RATINGS_CTE}, {s.MOVIES_CTE},
    measures AS (
        SELECT year_month, 'movies_by_avg_rating' AS kind, 10 AS places, {s.mean()} AS measure
        FROM clean JOIN films USING (movie_id) GROUP BY year_month, movie_id HAVING count(*) >= 5
        UNION ALL
        SELECT year_month, 'genres_by_ratings', 5, count(*)
        FROM (SELECT year_month, {s.EXPLODED_GENRE} AS genre FROM clean JOIN films USING (movie_id))
        GROUP BY year_month, genre),
    ranked AS (
        SELECT year_month, concat_ws('_', side, places, kind) AS report, places,
               rank() OVER w AS first_tied_place, row_number() OVER w AS place
        FROM measures, (VALUES ('top', -1), ('least', 1)) sides(side, sign)
        WINDOW w AS (PARTITION BY year_month, kind, side ORDER BY sign * measure))
    SELECT year_month, report, first_tied_place, count(*) FILTER (place <= places) AS listed,
           count(*) FILTER (place > places) AS left_out
    FROM ranked GROUP BY ALL HAVING listed > 0 AND left_out > 0"""

DAILY_VOLUME_ANOMALIES = f"""
    WITH {s.CLEAN_RATINGS_CTE},
    calendar AS (
        SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
        FROM clean),
    days AS (SELECT day, count(rating) AS n FROM calendar LEFT JOIN clean USING (day) GROUP BY day)
    SELECT day AS rating_date, n AS num_ratings, usual AS usual_ratings,
           CASE WHEN n > usual THEN 'spike' ELSE 'drop' END AS finding
    FROM (SELECT *, (SELECT median(earlier.n) FROM days earlier
                     WHERE days.day - earlier.day IN (7, 14, 21, 28, 35, 42, 49, 56)) AS usual
          FROM days)
    WHERE (n > 2 * usual OR 2 * n < usual) AND (n - usual) * (n - usual) > 25 * (usual + 1)"""

RATING_DRIFT = f"""
    WITH {s.CLEAN_RATINGS_CTE},
    counts AS (SELECT year_month, rating, min(day) AS day, count(*) AS n FROM clean GROUP BY ALL),
    months AS (SELECT year_month, min(day) AS day FROM clean GROUP BY ALL),
    sides AS (
        SELECT months.year_month, rating,
               sum(CASE WHEN counts.year_month = months.year_month THEN n ELSE 0 END) AS own,
               sum(n) - own AS earlier
        FROM months JOIN counts ON date_diff('month', counts.day, months.day) BETWEEN 0 AND 12
        GROUP BY months.year_month, rating)
    SELECT year_month, CAST(sum(own) AS BIGINT) AS num_ratings,
           CAST(sum(earlier) AS BIGINT) AS prior_ratings, sum(abs(difference)) / 2 AS drift
    FROM (SELECT *, own / sum(own) OVER w - earlier / nullif(sum(earlier) OVER w, 0) AS difference
          FROM sides WINDOW w AS (PARTITION BY year_month))
    GROUP BY year_month"""
