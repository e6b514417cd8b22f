"""Reference SQL for ``queries.loading``."""

from reelmart.queries.sql import shared as s

_STAGED_MOVIES_CTE = f"""
    movie_lines AS ({s.parse_csv_fields("movie_csv_lines")}),
    staged_movies AS (
        SELECT file_id, {s.parse_integer("id")} AS movie_id, title, genres
        FROM (
            SELECT file_id,
                   line.fields[least(list_position(header.fields, 'movieId'),
                                     list_position(header.fields, 'movie_id'))] AS id,
                   line.fields[list_position(header.fields, 'title')] AS title,
                   line.fields[list_position(header.fields, 'genres')] AS genres
            FROM movie_lines line JOIN movie_lines header USING (file_id)
            WHERE header.line_no = 1 AND line.line_no > 1 AND line.line_text <> ''))"""

_STAGED_RATINGS_CTE = f"""{s.RATING_LINES_CTE},
    staged_ratings AS (
        SELECT file_id, user_id, movie_id, rating, rating_timestamp
        FROM rating_lines
        QUALIFY count(reason) OVER (PARTITION BY file_id) = 0)"""

LOAD_MOVIES_CSV = f"WITH {_STAGED_MOVIES_CTE} SELECT * FROM staged_movies"

LOAD_RATINGS_CSV = f"WITH {_STAGED_RATINGS_CTE} SELECT * FROM staged_ratings"

QUARANTINE_RATING_LINES = f"""
    WITH {s.RATING_LINES_CTE}
    SELECT file_id, line_no, line_text, reason FROM rating_lines WHERE reason IS NOT NULL"""

CSV_TO_REPORTS = f"""
    WITH {_STAGED_MOVIES_CTE}, {_STAGED_RATINGS_CTE},
    films AS ({s.deduplicate_movies("staged_movies")}),
    chosen AS ({s.valid_ratings("staged_ratings")} AND {s.between("2024-01-01", "2024-04-01")})
    {s.ranking_reports()}"""

STAGE_TO_DATABASE = """
    SELECT 'movies' AS table_name, count(*) AS num_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)) AS distinct_rows,
           3 * count(*) - count(movie_id) - count(title) - count(genres) AS null_cells,
           CAST(coalesce(sum(length(title)), 0) + coalesce(sum(length(genres)), 0) AS BIGINT)
               AS text_length,
           CAST(0 AS DECIMAL(18, 1)) AS rating_sum
    FROM movies
    UNION ALL
    SELECT 'ratings', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)),
           4 * count(*) - count(user_id) - count(movie_id) - count(rating)
               - count(rating_timestamp),
           0, CAST(coalesce(sum(rating), 0) AS DECIMAL(18, 1))
    FROM ratings"""

WRITE_JDBC = "SELECT movie_id, title, genres FROM movies"

SCAN_TABLE = f"""
    WITH {s.CLEAN_RATINGS_CTE}
    SELECT user_id, movie_id, rating, rating_time
    FROM clean WHERE {s.between("2023-03-01", "2023-04-01")}"""

REPORT_FROM_DATABASE = f"""
    WITH {s.CLEAN_RATINGS_CTE}
    SELECT movie_id, count(*) AS num_ratings, {s.mean()} AS avg_rating,
           min(rating_time) AS first_time, max(rating_time) AS last_time
    FROM clean WHERE movie_id IS NOT NULL AND {s.IN_2023}
    GROUP BY movie_id"""
