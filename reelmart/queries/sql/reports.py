"""SQL for ``queries.reports``."""

from reelmart.queries.sql import shared as s


def _movie_stats_sql(condition: str) -> str:
    return f"""
        WITH {s.CLEAN_RATINGS_CTE}, {s.MOVIES_CTE}
        SELECT movie_id, title, count(*) AS num_ratings, {s.mean()} AS avg_rating
        FROM clean JOIN films USING (movie_id) WHERE {condition}
        GROUP BY movie_id, title HAVING count(*) >= 5"""


def _genre_counts_sql(condition: str) -> str:
    return f"""
        WITH {s.CLEAN_RATINGS_CTE}, {s.MOVIES_CTE}
        SELECT genre, count(*) AS total_ratings
        FROM (SELECT {s.EXPLODED_GENRE} AS genre FROM clean JOIN films USING (movie_id) WHERE {condition})
        GROUP BY genre"""


def _top_n_sql(n: int, order_by: str, source_sql: str) -> str:
    return f"""
        SELECT CAST(row_number() OVER (ORDER BY {order_by}) AS INT) AS place, *
        FROM ({source_sql}) QUALIFY place <= {n}"""


def _window_rankings_sql(start: str, end: str) -> str:
    window_cte = f"chosen AS (SELECT * FROM clean WHERE {s.between(start, end)})"
    return f"WITH {s.CLEAN_RATINGS_CTE}, {s.MOVIES_CTE}, {window_cte} {s.ranking_reports()}"


_FIRST_MONTH = (
    "(SELECT date_trunc('month', coalesce(min(day), DATE '1995-01-01')) FROM clean)"
)
_LAST_COMPLETE_MONTH = "DATE '2024-05-01'"
_MONTH_AFTER_CURSOR = f"""least({_LAST_COMPLETE_MONTH}, coalesce(
    (SELECT CAST(max(year_month) || '-01' AS DATE) + INTERVAL 1 MONTH FROM report_ledger),
    {_FIRST_MONTH}))"""

_REQUESTS_CTE = f"""
    requests AS (
        SELECT *, {s.parse_date("start_date")} AS first_day,
               CASE WHEN coalesce(end_date, '') = '' THEN CAST(first_day + INTERVAL 1 MONTH AS DATE)
                    ELSE {s.parse_date("end_date")} END AS end_day,
               CASE WHEN coalesce(start_date, '') = '' THEN 'auto'
                    WHEN first_day IS NULL OR end_day IS NULL THEN 'invalid'
                    ELSE 'manual' END AS mode,
               row_number() OVER (ORDER BY started_at, run_id) AS turn
        FROM report_runs)"""

MOVIE_RATING_STATS = _movie_stats_sql("TRUE")

MIN_SUPPORT = _movie_stats_sql(s.IN_2023)

GENRE_COUNTS = _genre_counts_sql("TRUE")

TOP_10_MOVIES_BY_AVG_RATING = _top_n_sql(10, "avg_rating DESC, movie_id", MIN_SUPPORT)

LEAST_10_MOVIES_BY_AVG_RATING = _top_n_sql(10, "avg_rating, movie_id", MIN_SUPPORT)

TOP_5_GENRES_BY_RATINGS = _top_n_sql(
    5, "total_ratings DESC, genre", _genre_counts_sql(s.IN_2023)
)

LEAST_5_GENRES_BY_RATINGS = _top_n_sql(
    5, "total_ratings, genre", _genre_counts_sql(s.IN_2023)
)

REPORT_BATCH = _window_rankings_sql("2023-01-01", "2024-01-01")

MANUAL_WINDOW_REPORT = _window_rankings_sql("2023-03-01", "2023-05-15")

WRITE_REPORT_CSV = MOVIE_RATING_STATS

REPORT_CSV_FILES = f"""
    SELECT report || '_2023-03-01.csv' AS file_name, place + 1 AS line_no,
           concat_ws(',', CASE WHEN regexp_matches(name, '[",\\r\\n]')
                               THEN '"' || replace(name, '"', '""') || '"' ELSE name END,
                     num_ratings, avg_rating) AS line_text
    FROM ({_window_rankings_sql("2023-03-01", "2023-04-01")})
    UNION ALL
    SELECT unnest(['top', 'least']) || '_10_movies_by_avg_rating_2023-03-01.csv', 1,
           'title,num_ratings,avg_rating'
    UNION ALL
    SELECT unnest(['top', 'least']) || '_5_genres_by_ratings_2023-03-01.csv', 1,
           'genre,total_ratings'"""

CUSTOM_NAMED_REPORTS = f"""
    WITH {s.CLEAN_RATINGS_CTE}
    SELECT 'ratings_by_value' AS report, CAST(rating AS VARCHAR) AS label,
           count(*) AS num_ratings, count(DISTINCT user_id) AS num_users
    FROM clean WHERE {s.IN_2023} GROUP BY rating
    UNION ALL
    SELECT 'ratings_by_quarter', 'Q' || quarter(day), count(*), count(DISTINCT user_id)
    FROM clean WHERE {s.IN_2023} GROUP BY quarter(day)"""

SCHEDULED_NAMED_REPORTS = f"""
    WITH {s.CLEAN_RATINGS_CTE}, {s.MOVIES_CTE},
    runs AS (
        SELECT run_no,
            strftime(least({_LAST_COMPLETE_MONTH}, {_MONTH_AFTER_CURSOR} + to_months(step)), '%Y-%m')
                AS year_month
        FROM (VALUES (1, 0), (3, 1)) successes(run_no, step)),
    labelled AS (
        SELECT run_no, year_month, user_id,
            unnest(['ratings_by_weekday', 'ratings_by_listing']) AS report,
            unnest([dayname(day), if(title IS NULL, 'unlisted', 'listed')]) AS label
        FROM runs JOIN clean USING (year_month) LEFT JOIN films USING (movie_id))
    SELECT run_no, year_month, report, label,
           count(*) AS num_ratings, count(DISTINCT user_id) AS num_users
    FROM labelled GROUP BY ALL"""

EARLIEST_RATING = f"""
    WITH {s.CLEAN_RATINGS_CTE}
    SELECT coalesce(min(rating_time), TIMESTAMP '1995-01-01') AS earliest_time FROM clean"""

NEXT_WINDOW = f"""
    WITH {s.CLEAN_RATINGS_CTE}
    SELECT cursor, strftime(month, '%Y-%m') AS year_month, CAST(month AS DATE) AS window_start,
           CAST(month + INTERVAL 1 MONTH AS DATE) AS window_end
    FROM (SELECT 'saved' AS cursor, {_MONTH_AFTER_CURSOR} AS month
          UNION ALL SELECT 'none', least({_LAST_COMPLETE_MONTH}, {_FIRST_MONTH}))"""

ADVANCE_CURSOR = f"""
    WITH {s.CLEAN_RATINGS_CTE}
    SELECT strftime(least({_LAST_COMPLETE_MONTH}, {_FIRST_MONTH} + to_months(step)), '%Y-%m')
               AS year_month
    FROM (VALUES (0), (1)) runs(step)"""

MONTHLY_REPORT_RUN = f"""
    WITH {s.CLEAN_RATINGS_CTE}, {s.MOVIES_CTE},
    chosen AS (SELECT * FROM clean WHERE year_month = strftime({_MONTH_AFTER_CURSOR}, '%Y-%m'))
    {s.ranking_reports("year_month")}"""

MONTHLY_BACKFILL = f"""
    WITH {s.CLEAN_RATINGS_CTE}, {s.MOVIES_CTE},
    chosen AS (
        SELECT * FROM clean ANTI JOIN report_ledger USING (year_month)
        WHERE year_month <= '2024-05')
    {s.ranking_reports("year_month")}"""

MANUAL_WINDOW_REPORTS = f"""
    WITH {s.CLEAN_RATINGS_CTE}, {s.MOVIES_CTE}, {_REQUESTS_CTE},
    chosen AS (SELECT * FROM clean JOIN requests ON day >= first_day AND day < end_day)
    {s.ranking_reports("run_id")}"""

REPLAY_REPORT_RUNS = f"""
    WITH RECURSIVE {s.CLEAN_RATINGS_CTE}, {_REQUESTS_CTE},
    played(turn, target, cursor) AS (
        SELECT CAST(0 AS BIGINT), CAST(NULL AS DATE), CAST(NULL AS DATE)
        UNION ALL
        SELECT turn, month, CASE WHEN mode = 'auto' AND NOT interrupted THEN month ELSE cursor END
        FROM (
            SELECT requests.*, cursor,
                   CAST(least(coalesce(cursor + INTERVAL 1 MONTH, {_FIRST_MONTH}),
                              date_trunc('month', make_timestamp(epoch_us(started_at)))
                                  - INTERVAL 1 MONTH) AS DATE) AS month
            FROM played JOIN requests ON requests.turn = played.turn + 1))
    SELECT run_id, mode,
           CASE mode WHEN 'auto' THEN strftime(target, '%Y-%m')
                     WHEN 'manual' THEN start_date END AS label,
           CASE mode WHEN 'auto' THEN target WHEN 'manual' THEN first_day END AS window_start,
           CASE mode WHEN 'auto' THEN CAST(target + INTERVAL 1 MONTH AS DATE)
                     WHEN 'manual' THEN end_day END AS window_end,
           strftime(cursor, '%Y-%m') AS cursor_after
    FROM played JOIN requests USING (turn)"""

RESTATE_LATE_MONTHS = f"""
    WITH {s.CLEAN_RATINGS_CTE}, {s.FEED_CTE}, {s.MOVIES_CTE},
    due AS (
        SELECT year_month FROM feed
        WHERE received_at > (SELECT max(reported_at) FROM report_ledger
                             WHERE report_ledger.year_month = feed.year_month)),
    chosen AS (
        SELECT * FROM (SELECT * FROM clean UNION ALL BY NAME SELECT * FROM feed)
        SEMI JOIN due USING (year_month))
    {s.ranking_reports("year_month")}"""
