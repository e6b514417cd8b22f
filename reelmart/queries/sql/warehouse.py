"""SQL for ``queries.warehouse``.

Queries that return ``rating_id`` have no SQL equivalent because the order in which IDs are
assigned is unspecified.
"""

from reelmart.queries.sql import shared as s

_RATINGS = f"WITH {s.CLEAN_RATINGS_CTE} SELECT user_id, movie_id, rating, rating_time FROM clean"

_DATE_ID = "CAST(strftime(day, '%Y%m%d') AS INT)"

CLEAN_MOVIES = """
    SELECT movie_id, trim(title, ' ') AS title, genres
    FROM movies WHERE movie_id IS NOT NULL AND title IS NOT NULL"""

BUILD_WAREHOUSE = f"""
    WITH {s.CLEAN_RATINGS_CTE}, {s.MOVIES_CTE}
    SELECT 'clean_movies' AS table_name, count(*) AS num_rows,
           min(movie_id) AS min_key, max(movie_id) AS max_key,
           (SELECT count(*) FROM ({CLEAN_MOVIES})) - count(*) AS key_violations
    FROM films
    UNION ALL SELECT 'clean_ratings', count(*), NULL, NULL, 0 FROM clean
    UNION ALL SELECT 'dim_movie', count(*), min(movie_id), max(movie_id), 0 FROM films
    UNION ALL SELECT 'dim_user', count(DISTINCT user_id), min(user_id), max(user_id),
                     count(*) - count(user_id) FROM clean
    UNION ALL SELECT 'dim_date', count(DISTINCT day), min({_DATE_ID}), max({_DATE_ID}), 0 FROM clean
    UNION ALL SELECT 'fact_ratings', count(*), min(1), nullif(count(*), 0), 0 FROM clean"""

CLEAN_RATINGS = f"""
    WITH {s.CLEAN_RATINGS_CTE} SELECT user_id, movie_id, rating, rating_time AS rating_timestamp FROM clean"""

DIM_MOVIE = f"WITH {s.MOVIES_CTE} SELECT * FROM films"

OVERWRITE_TABLE = DIM_MOVIE

DIM_USER = f"WITH {s.CLEAN_RATINGS_CTE} SELECT DISTINCT user_id FROM clean WHERE user_id IS NOT NULL"

DIM_DATE = f"""
    WITH {s.CLEAN_RATINGS_CTE}
    SELECT day AS date, {_DATE_ID} AS date_id,
           CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month,
           rpad(monthname(day), 9, ' ') AS month_name, 'Q' || quarter(day) AS quarter,
           rpad(dayname(day), 9, ' ') AS day_of_week, isodow(day) > 5 AS is_weekend
    FROM (SELECT DISTINCT day FROM clean)"""

DISTINCT_DATES = f"WITH {s.CLEAN_RATINGS_CTE} SELECT DISTINCT day AS date FROM clean"

DIMENSION_COUNTS = f"""
    WITH {s.CLEAN_RATINGS_CTE}, {s.MOVIES_CTE}
    SELECT 'dim_movie' AS table_name, count(*) AS num_rows FROM films
    UNION ALL SELECT 'dim_user', count(DISTINCT user_id) FROM clean
    UNION ALL SELECT 'dim_date', count(DISTINCT day) FROM clean"""

MOVIE_GENRE_BRIDGE = f"""
    WITH {s.MOVIES_CTE}
    SELECT movie_id, CAST(generate_subscripts({s.GENRE_TOKENS}, 1) AS INT) AS token_no, {s.EXPLODED_GENRE} AS genre
    FROM films"""

JOIN_FACT_MOVIE = f"""
    WITH {s.CLEAN_RATINGS_CTE}, {s.MOVIES_CTE}
    SELECT movie_id, user_id, rating, rating_time, title, genres
    FROM clean JOIN films USING (movie_id)"""

EXPLODE_GENRES = f"""
    SELECT movie_id, user_id, rating, rating_time, {s.EXPLODED_GENRE} AS genre FROM ({JOIN_FACT_MOVIE})"""

FILTER_TIME_WINDOW = f"{_RATINGS} WHERE {s.IN_2023}"

CLUSTERED_WINDOW_LOOKUP = f"{_RATINGS} WHERE {s.between('2023-02-15', '2023-05-01')}"

WRITE_CLUSTERED = f"""
    WITH {s.CLEAN_RATINGS_CTE} SELECT user_id, movie_id, rating, rating_time, year_month FROM clean"""

CLUSTERED_MOVIE_LOOKUP = f"""{_RATINGS}
    WHERE movie_id = (SELECT movie_id FROM clean WHERE movie_id IS NOT NULL
                      GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 1)"""

CHECK_PRIMARY_KEYS = f"""
    WITH {s.CLEAN_RATINGS_CTE}
    SELECT 'dim_movie' AS table_name, 'repeated' AS violation, movie_id AS key_value,
           count(*) AS num_rows
    FROM ({CLEAN_MOVIES}) GROUP BY movie_id HAVING count(*) > 1
    UNION ALL
    SELECT 'dim_user', 'null', NULL, count(*) FROM clean WHERE user_id IS NULL
    HAVING count(*) > 0"""

CHECK_PRIMARY_KEY = f"""
    SELECT table_name, CAST(coalesce(sum(num_rows), 0) AS BIGINT) AS num_rows,
           CASE WHEN count(violation) > 0 THEN 'fail' ELSE 'pass' END AS verdict
    FROM (VALUES ('dim_movie'), ('dim_user')) checked(table_name)
    LEFT JOIN ({CHECK_PRIMARY_KEYS}) USING (table_name)
    GROUP BY table_name"""

CHECK_UNIQUE = """
    SELECT movie_id, count(*) AS num_rows
    FROM movies WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) > 1"""
