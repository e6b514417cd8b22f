"""SQL fragments shared across the query modules."""


def mean(sum_expr: str = "sum(rating)", count_expr: str = "count(*)") -> str:
    """Build a SQL expression for a mean rounded half-up to two decimal places.

    Uses integer arithmetic because DuckDB divides decimals as floats.
    """
    hundredths = f"(CAST({sum_expr} * 200 AS BIGINT) + {count_expr}) // nullif(2 * {count_expr}, 0)"
    return f"CAST(CAST({hundredths} AS BIGINT) * 0.01 AS DECIMAL(3, 2))"


def valid_ratings(source: str) -> str:
    return f"""
        SELECT *, make_timestamp(rating_timestamp * 1000000) AS rating_time,
               CAST(rating_time AS DATE) AS day, strftime(day, '%Y-%m') AS year_month
        FROM {source}
        WHERE rating BETWEEN 0.5 AND 5.0 AND rating_timestamp IS NOT NULL"""


def deduplicate_movies(source: str, key: str = "movie_id") -> str:
    return f"""
        SELECT {key}, title, genres
        FROM (SELECT * REPLACE (trim(title, ' ') AS title) FROM {source})
        WHERE movie_id IS NOT NULL AND title IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY title, genres NULLS FIRST) = 1"""


def between(start: str, end: str) -> str:
    return f"day >= DATE '{start}' AND day < DATE '{end}'"


def parse_date(expr: str) -> str:
    """Build a SQL expression that parses ``yyyy-M-d`` or ``yyyy-M`` as a date (null if invalid)."""
    return f"""CASE
        WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
            THEN TRY_CAST({expr} AS DATE)
        WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}')
            THEN TRY_CAST({expr} || '-1' AS DATE) END"""


def ranking_reports(period_col: str | None = None) -> str:
    """Build the SQL for the four ranking reports, optionally partitioned by ``period_col``.

    The result must follow a WITH clause that defines the ``films`` CTE and a ``chosen`` CTE
    containing the ratings to rank.
    """
    key_prefix = f"{period_col}, " if period_col else ""
    partition_clause = f"PARTITION BY {period_col}" if period_col else ""
    return f""",
    by_movie AS (
        SELECT {key_prefix}movie_id, title AS name, count(*) AS num_ratings, {mean()} AS avg_rating
        FROM chosen JOIN films USING (movie_id)
        GROUP BY {key_prefix}movie_id, title HAVING count(*) >= 5),
    by_genre AS (
        SELECT {key_prefix}NULL AS movie_id, name, count(*) AS num_ratings, NULL AS avg_rating
        FROM (SELECT {key_prefix}{EXPLODED_GENRE} AS name FROM chosen JOIN films USING (movie_id))
        GROUP BY {key_prefix}name)
    SELECT {key_prefix}report, CAST(place AS INT) AS place, movie_id, name, num_ratings, avg_rating
    FROM (
        SELECT *, 'top_10_movies_by_avg_rating' AS report,
               row_number() OVER ({partition_clause} ORDER BY avg_rating DESC, movie_id) AS place
        FROM by_movie QUALIFY place <= 10
        UNION ALL
        SELECT *, 'least_10_movies_by_avg_rating',
               row_number() OVER ({partition_clause} ORDER BY avg_rating, movie_id) AS place
        FROM by_movie QUALIFY place <= 10
        UNION ALL
        SELECT *, 'top_5_genres_by_ratings',
               row_number() OVER ({partition_clause} ORDER BY num_ratings DESC, name) AS place
        FROM by_genre QUALIFY place <= 5
        UNION ALL
        SELECT *, 'least_5_genres_by_ratings',
               row_number() OVER ({partition_clause} ORDER BY num_ratings, name) AS place
        FROM by_genre QUALIFY place <= 5)"""


def sessions(source: str) -> str:
    return f"""
        SELECT user_id, CAST(session_no AS INT) AS session_no, min(rating_time) AS start_time,
               max(rating_time) AS end_time, count(*) AS num_ratings, {mean()} AS avg_rating
        FROM (
            SELECT *, 1 + count(*) FILTER (gap > 1800)
                              OVER (PARTITION BY user_id ORDER BY rating_timestamp) AS session_no
            FROM (SELECT *, rating_timestamp - lag(rating_timestamp)
                                OVER (PARTITION BY user_id ORDER BY rating_timestamp) AS gap
                  FROM {source} WHERE user_id IS NOT NULL))
        GROUP BY user_id, session_no"""


GENRE_TOKENS = "string_split(nullif(genres, ''), '|')"
EXPLODED_GENRE = f"unnest({GENRE_TOKENS})"
EXPLODED_DISTINCT_GENRE = f"unnest(list_distinct({GENRE_TOKENS}))"
RECEIVED_TIME = "make_timestamp(epoch_us(received_at))"
IN_2023 = between("2023-01-01", "2024-01-01")

CLEAN_RATINGS_CTE = f"clean AS ({valid_ratings('ratings')})"
RATINGS_WITH_IDS_CTE = f"known AS ({valid_ratings('ratings')} AND user_id IS NOT NULL AND movie_id IS NOT NULL)"
FEED_CTE = f"feed AS ({valid_ratings('(SELECT DISTINCT * FROM rating_feed)')})"
MOVIES_CTE = f"films AS ({deduplicate_movies('movies')})"


def parse_csv_fields(source: str) -> str:
    """Build a query that splits each CSV line in ``source`` into a ``fields`` array.

    Quoted fields are unquoted and empty fields become null.
    """
    return f"""
        SELECT *, list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: nullif(CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"')
                                  THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
        FROM {source}"""


def parse_integer(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *')
                    THEN TRY_CAST(trim({expr}) AS BIGINT) END"""


def parse_rating(expr: str) -> str:
    decimal_expr = f"TRY_CAST(trim({expr}) AS DECIMAL(38, 30))"
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
                     AND abs({decimal_expr}) < 9.95
                    THEN CAST(round({decimal_expr}, 1) AS DECIMAL(2, 1)) END"""


RATING_LINES_CTE = f"""
    rating_lines AS (
        SELECT file_id, line_no, line_text,
               {parse_integer("fields[1]")} AS user_id, {parse_integer("fields[2]")} AS movie_id,
               {parse_rating("fields[3]")} AS rating, {parse_integer("fields[4]")} AS rating_timestamp,
               CASE WHEN len(fields) <> 4 OR len(string_split(line_text, '"')) % 2 = 0
                        THEN 'field_count'
                    WHEN fields[1] IS NOT NULL AND user_id IS NULL THEN 'user_id'
                    WHEN fields[2] IS NOT NULL AND movie_id IS NULL THEN 'movie_id'
                    WHEN fields[3] IS NOT NULL AND rating IS NULL THEN 'rating'
                    WHEN fields[4] IS NOT NULL AND rating_timestamp IS NULL THEN 'rating_timestamp'
               END AS reason
        FROM ({parse_csv_fields("rating_csv_lines")})
        WHERE line_no > 1)"""
