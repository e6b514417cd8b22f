"""Reference SQL for ``queries.changes``: expected merge results, computed in a single batch."""

from reelmart.queries.sql import shared as s

_ALL_RATINGS_CTE = f"""{s.CLEAN_RATINGS_CTE}, {s.FEED_CTE},
    everything AS (
        SELECT *, '' AS load FROM clean
        UNION ALL BY NAME SELECT *, strftime({s.RECEIVED_TIME}, '%Y-%m') AS load FROM feed)"""

_SNAPSHOTS_CTE = f"""
    copies AS ({s.deduplicate_movies("movie_snapshots", "snapshot_date, movie_id")}),
    dates AS (
        SELECT snapshot_date, row_number() OVER w AS turn,
               lead(snapshot_date) OVER w AS next_date
        FROM (SELECT DISTINCT snapshot_date FROM movie_snapshots)
        WINDOW w AS (ORDER BY snapshot_date)),
    dated AS (SELECT * FROM copies JOIN dates USING (snapshot_date))"""

APPEND_FEED_TO_FACT = f"""
    WITH {_ALL_RATINGS_CTE}
    SELECT coalesce(nullif(load, ''), 'initial') AS load_name, count(*) AS num_rows,
           min(id) AS first_rating_id, max(id) AS last_rating_id,
           count(DISTINCT user_id) FILTER (load = first_load_of_user) AS new_users,
           count(DISTINCT day) FILTER (load = first_load_of_day) AS new_dates
    FROM (
        SELECT *, row_number() OVER (ORDER BY load) AS id,
               min(load) OVER (PARTITION BY user_id) AS first_load_of_user,
               min(load) OVER (PARTITION BY day) AS first_load_of_day
        FROM everything)
    GROUP BY load"""

UPSERT_CURRENT_RATINGS = f"""
    WITH {_ALL_RATINGS_CTE}
    SELECT user_id, movie_id, rating, rating_time,
           min(rating_time) OVER (PARTITION BY user_id, movie_id) AS first_time
    FROM everything WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rating_time DESC, rating DESC) = 1"""

MERGE_MOVIE_MONTH_TOTALS = f"""
    WITH {_ALL_RATINGS_CTE}
    SELECT year_month, movie_id, count(*) AS num_ratings,
           CAST(sum(rating) AS DECIMAL(18, 1)) AS rating_sum, {s.mean()} AS avg_rating
    FROM everything WHERE movie_id IS NOT NULL GROUP BY year_month, movie_id"""

REFRESH_MOVIES_WITH_KEY_GATE = """
    WITH marked AS (
        SELECT *, movie_id IS NOT NULL AND title IS NOT NULL AS is_clean,
               count(title) OVER (PARTITION BY snapshot_date, movie_id) > 1 AS is_repeated
        FROM movie_snapshots),
    loads AS (
        SELECT snapshot_date, count(*) AS staged_rows, count(*) FILTER (is_clean) AS clean_rows,
               count(DISTINCT movie_id) FILTER (is_repeated) AS repeated_ids,
               repeated_ids = 0 AS accepted
        FROM marked GROUP BY snapshot_date)
    SELECT loads.*, live.snapshot_date AS live_snapshot, coalesce(live.clean_rows, 0) AS live_rows
    FROM loads ASOF LEFT JOIN (SELECT * FROM loads WHERE accepted) live
        ON loads.snapshot_date >= live.snapshot_date"""

CATALOGUE_CHANGES = f"""
    WITH {_SNAPSHOTS_CTE}
    SELECT snapshot_date, movie_id,
           CASE WHEN a.title IS NULL THEN 'added' WHEN b.title IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           a.title AS old_title, a.genres AS old_genres,
           b.title AS new_title, b.genres AS new_genres
    FROM (SELECT next_date AS snapshot_date, movie_id, title, genres
          FROM dated WHERE next_date IS NOT NULL) a
    FULL JOIN (SELECT * FROM dated WHERE turn > 1) b USING (snapshot_date, movie_id)
    WHERE a.title IS DISTINCT FROM b.title OR a.genres IS DISTINCT FROM b.genres"""

MOVIE_HISTORY = f"""
    WITH {_SNAPSHOTS_CTE}
    SELECT movie_id, min(snapshot_date) AS valid_from,
           CASE WHEN count(next_date) = count(*) THEN max(next_date) END AS valid_to,
           title, genres, valid_to IS NULL AS is_current
    FROM (SELECT *, turn - row_number() OVER (PARTITION BY movie_id, title, genres ORDER BY turn)
                        AS run
          FROM dated)
    GROUP BY movie_id, title, genres, run"""

GENRE_COUNTS_AS_OF = f"""
    WITH {s.CLEAN_RATINGS_CTE}, {_SNAPSHOTS_CTE}
    SELECT year_month, genre, count(*) AS total_ratings
    FROM (
        SELECT year_month, {s.EXPLODED_GENRE} AS genre
        FROM clean JOIN dated USING (movie_id)
        WHERE (day >= snapshot_date OR turn = 1) AND (day < next_date OR next_date IS NULL))
    GROUP BY year_month, genre"""

ERASE_USERS = f"""
    WITH {s.CLEAN_RATINGS_CTE},
    erased AS (
        SELECT user_id, true AS is_erased FROM clean
        GROUP BY user_id HAVING max(day) < DATE '2022-01-01'),
    layers AS (
        SELECT 'staging_ratings' AS table_name, user_id, rating FROM ratings
        UNION ALL SELECT unnest(['clean_ratings', 'fact_ratings']), user_id, rating FROM clean
        UNION ALL SELECT DISTINCT 'dim_user', user_id, NULL FROM clean WHERE user_id IS NOT NULL)
    SELECT table_name, count(*) AS rows_before, count(*) - count(is_erased) AS rows_after,
           count(DISTINCT user_id) FILTER (is_erased IS NULL) AS users_after,
           CAST(sum(rating) FILTER (is_erased IS NULL) AS DECIMAL(18, 1)) AS rating_sum_after
    FROM layers LEFT JOIN erased USING (user_id) GROUP BY table_name
    UNION ALL
    SELECT 'dim_date', count(DISTINCT day), count(DISTINCT day) FILTER (is_erased IS NULL),
           NULL, NULL
    FROM clean LEFT JOIN erased USING (user_id)"""
