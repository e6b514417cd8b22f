"""Reference SQL for ``queries.expressions``."""

from reelmart.queries.sql import shared as s

_DAILY_COUNTS_CTE = f"{s.CLEAN_RATINGS_CTE}, days AS (SELECT day AS date, count(*) AS num_ratings FROM clean GROUP BY day)"


def _build_per_day_sql(columns: str) -> str:
    return f"WITH {_DAILY_COUNTS_CTE} SELECT date, num_ratings, {columns} FROM days"


def _build_per_run_sql(date_expr: str) -> str:
    return f"""
        WITH {_DAILY_COUNTS_CTE}
        SELECT date, run_id, start_date, num_ratings
        FROM (SELECT *, {date_expr} AS date FROM report_runs) LEFT JOIN days USING (date)"""


TRIM_TITLE = "SELECT movie_id, title, trim(title, ' ') AS trimmed FROM movies"

SPLIT_GENRES = f"""
    SELECT movie_id, genres, CAST(coalesce(len({s.GENRE_TOKENS}), 0) AS INT) AS num_tokens,
           {s.GENRE_TOKENS}[1] AS first_genre, {s.GENRE_TOKENS}[-1] AS last_genre
    FROM movies"""

EPOCH_TO_TIMESTAMP = """
    SELECT rating_timestamp, make_timestamp(rating_timestamp * 1000000) AS rating_time
    FROM ratings"""

TIMESTAMP_TO_DATE = (
    f"WITH {s.CLEAN_RATINGS_CTE} SELECT rating_time, day AS date FROM clean"
)

DATE_KEY = _build_per_day_sql("CAST(strftime(date, '%Y%m%d') AS INT) AS date_id")

DATE_PARTS = _build_per_day_sql(
    ", ".join(
        f"CAST({part}(date) AS INT) AS {part}" for part in ("year", "quarter", "month")
    )
)

DATE_NAMES = _build_per_day_sql(
    "rpad(monthname(date), 9, ' ') AS month_name, rpad(dayname(date), 9, ' ') AS day_of_week"
)

QUARTER_LABEL = _build_per_day_sql("'Q' || quarter(date) AS quarter")

IS_WEEKEND = _build_per_day_sql("isodow(date) > 5 AS is_weekend")

MONTH_FLOOR = _build_per_day_sql(
    "CAST(date_trunc('month', date) AS DATE) AS month_start"
)

MONTH_ADD = _build_per_day_sql(
    "CAST(date - INTERVAL 1 MONTH AS DATE) AS month_before, "
    "CAST(date + INTERVAL 1 MONTH AS DATE) AS month_after"
)

PERIOD_LABEL = _build_per_day_sql(
    "strftime(date, '%Y-%m-%d') AS day_label, strftime(date, '%Y-%m') AS year_month"
)

PARSE_DATE = _build_per_run_sql(
    f"CASE WHEN length(start_date) = 10 THEN {s.parse_date('start_date')} END"
)

PARSE_PERIOD = _build_per_run_sql(s.parse_date("start_date"))

ROUND_MEAN = f"""
    WITH {s.CLEAN_RATINGS_CTE}
    SELECT movie_id, count(*) AS num_ratings, CAST(sum(rating) AS DECIMAL(18, 1)) AS rating_sum,
           {s.mean()} AS avg_rating
    FROM clean WHERE movie_id IS NOT NULL GROUP BY movie_id"""

CAST_RATING = f"""
    SELECT *, {s.parse_rating("rating_text")} AS rating
    FROM (SELECT fields[3] AS rating_text, count(*) AS num_lines
          FROM ({s.parse_csv_fields("rating_csv_lines")}) WHERE line_no > 1 GROUP BY rating_text)"""
