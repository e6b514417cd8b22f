"""SQL for ``queries.streams``: batch queries that compute each stream's expected result."""

from reelmart.queries.sql import shared as s

STREAM_CSV_TO_CLEAN = f"""
    WITH {s.RATING_LINES_CTE}
    SELECT file_id, count(*) FILTER (is_clean) AS clean_rows,
           count(*) FILTER (reason IS NULL AND is_clean IS NOT TRUE) AS dropped_rows,
           count(reason) AS malformed_lines,
           CAST(coalesce(sum(rating) FILTER (is_clean), 0) AS DECIMAL(18, 1)) AS rating_sum
    FROM (SELECT *, reason IS NULL AND rating BETWEEN 0.5 AND 5.0 AND rating_timestamp IS NOT NULL
                        AS is_clean
          FROM rating_lines)
    GROUP BY file_id"""

STREAM_FEED_TO_MASTER = f"""
    WITH {s.FEED_CTE}, {s.MOVIES_CTE}
    SELECT event_id, user_id, movie_id, rating, rating_time, title, genres
    FROM feed JOIN films USING (movie_id)"""

STREAM_MONTHLY_REPORTS = f"""
    WITH {s.FEED_CTE}, {s.MOVIES_CTE}, chosen AS (SELECT * FROM feed) {s.ranking_reports("year_month")}"""

STREAM_TRENDING_MOVIES = f"""
    WITH {s.FEED_CTE},
    totals AS (
        SELECT window_start, movie_id, count(*) AS num_ratings, {s.mean()} AS avg_rating
        FROM (SELECT *, day - CAST(unnest(range(7)) AS INT) AS window_start FROM feed)
        WHERE movie_id IS NOT NULL GROUP BY window_start, movie_id HAVING count(*) >= 5)
    SELECT window_start, CAST(row_number() OVER w AS INT) AS place,
           movie_id, num_ratings, avg_rating
    FROM totals WINDOW w AS (PARTITION BY window_start ORDER BY num_ratings DESC, movie_id)
    QUALIFY place <= 10"""

STREAM_CURRENT_MOVIE_SCORES = f"""
    WITH {s.FEED_CTE}
    SELECT movie_id, count(*) AS num_users, {s.mean()} AS avg_rating
    FROM (SELECT * FROM feed WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                                     ORDER BY rating_time DESC, rating DESC) = 1)
    GROUP BY movie_id"""

STREAM_USER_SESSIONS = f"""
    WITH {s.FEED_CTE} SELECT user_id, start_time, end_time, num_ratings FROM ({s.sessions("feed")})"""

STREAM_DAILY_ENGAGEMENT = f"""
    WITH {s.FEED_CTE}
    SELECT day AS activity_date, count(*) AS num_ratings, count(DISTINCT user_id) AS active_users,
           count(DISTINCT user_id) FILTER (day = first_day) AS first_seen_users
    FROM (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM feed)
    GROUP BY day"""
