"""SQL for ``queries.trends``."""

from reelmart.queries.sql import shared as s

_USER_RATINGS_CTE = f"rated AS ({s.valid_ratings('ratings')} AND user_id IS NOT NULL)"
_MOVIE_RATINGS_CTE = f"rated AS ({s.valid_ratings('ratings')} AND movie_id IS NOT NULL)"

_ACTIVE_MONTHS_CTE = f"""{_USER_RATINGS_CTE},
    active AS (
        SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort
        FROM (SELECT DISTINCT user_id, date_trunc('month', day) AS month FROM rated))"""

_DAILY_MOVIE_TOTALS_CTE = f"""{_MOVIE_RATINGS_CTE},
    days AS (SELECT movie_id, day, count(*) AS n, sum(rating) AS total FROM rated GROUP BY ALL)"""

GENRE_TRENDS = f"""
    WITH {s.CLEAN_RATINGS_CTE}, {s.MOVIES_CTE}
    SELECT year_month, genre, count(*) AS total_ratings, {s.mean()} AS avg_rating
    FROM (SELECT year_month, rating, {s.EXPLODED_GENRE} AS genre FROM clean JOIN films USING (movie_id))
    GROUP BY year_month, genre"""

GENRE_WEEKDAY_CUBE = f"""
    WITH {s.CLEAN_RATINGS_CTE}, {s.MOVIES_CTE},
    joined AS (SELECT *, CAST(isodow(day) AS INT) AS weekday_no
               FROM clean JOIN films USING (movie_id))
    SELECT genre, weekday_no, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users,
           {s.mean()} AS avg_rating
    FROM (SELECT *, {s.EXPLODED_DISTINCT_GENRE} AS genre FROM joined) GROUP BY genre, ROLLUP (weekday_no)
    UNION ALL
    SELECT NULL, weekday_no, count(*), count(DISTINCT user_id), {s.mean()}
    FROM joined GROUP BY ROLLUP (weekday_no) HAVING count(*) > 0"""

TOP_MOVIES_PER_GENRE = f"""
    WITH {s.CLEAN_RATINGS_CTE}, {s.MOVIES_CTE},
    stats AS (
        SELECT CAST(year(day) AS INT) AS rating_year, genre, movie_id, title,
               count(*) AS num_ratings, {s.mean()} AS avg_rating
        FROM (SELECT *, {s.EXPLODED_DISTINCT_GENRE} AS genre FROM clean JOIN films USING (movie_id))
        GROUP BY rating_year, genre, movie_id, title HAVING count(*) >= 5)
    SELECT rating_year, genre, CAST(row_number() OVER w AS INT) AS place,
           movie_id, title, num_ratings, avg_rating
    FROM stats WINDOW w AS (PARTITION BY rating_year, genre ORDER BY avg_rating DESC, movie_id)
    QUALIFY place <= 10"""

WEIGHTED_MOVIE_RANKING = f"""
    WITH {s.CLEAN_RATINGS_CTE}, {s.MOVIES_CTE},
    overall AS (SELECT {s.mean()} AS c FROM clean JOIN films USING (movie_id)),
    scored AS (
        SELECT movie_id, title, count(rating) AS num_ratings,
               CAST((CAST((coalesce(sum(rating), 0) + 25 * c) * 20000 AS BIGINT) + num_ratings + 25)
                    // (2 * (num_ratings + 25)) * 0.0001 AS DECIMAL(5, 4)) AS score
        FROM films LEFT JOIN clean USING (movie_id) JOIN overall ON c IS NOT NULL
        GROUP BY movie_id, title, c)
    SELECT *, row_number() OVER (ORDER BY score DESC, movie_id) AS place FROM scored"""

MONTHLY_RANK_MOVERS = f"""
    WITH {s.CLEAN_RATINGS_CTE}, {s.MOVIES_CTE},
    charts AS (
        SELECT year_month, year(min(day)) * 12 + month(min(day)) AS month, movie_id,
               {s.mean()} AS avg_rating
        FROM clean JOIN films USING (movie_id) GROUP BY year_month, movie_id HAVING count(*) >= 5),
    placed AS (
        SELECT *,
               row_number() OVER (PARTITION BY month ORDER BY avg_rating DESC, movie_id) AS place,
               month - row_number() OVER (PARTITION BY movie_id ORDER BY month) AS run
        FROM charts)
    SELECT a.year_month, a.movie_id, a.avg_rating, a.place, b.place AS previous_place,
           b.place - a.place AS places_gained,
           CAST(row_number() OVER (PARTITION BY a.movie_id, a.run ORDER BY a.month) AS INT)
               AS months_in_a_row
    FROM placed a LEFT JOIN placed b ON a.movie_id = b.movie_id AND a.month = b.month + 1"""

MOVIE_RATING_TIMELINE = f"""
    WITH {_DAILY_MOVIE_TOTALS_CTE}
    SELECT movie_id, day AS rating_date, n AS day_ratings,
           CAST(sum(n) OVER ever AS BIGINT) AS total_ratings,
           {s.mean("sum(total) OVER ever", "sum(n) OVER ever")} AS total_avg,
           CAST(sum(n) OVER recent AS BIGINT) AS recent_ratings,
           {s.mean("sum(total) OVER recent", "sum(n) OVER recent")} AS recent_avg
    FROM days
    WINDOW ever AS (PARTITION BY movie_id ORDER BY day),
           recent AS (PARTITION BY movie_id ORDER BY day RANGE INTERVAL 29 DAY PRECEDING)"""

RATING_BURSTS = f"""
    WITH {_DAILY_MOVIE_TOTALS_CTE}
    SELECT movie_id, day AS rating_date, n AS day_ratings,
           CAST(coalesce(sum(n) OVER w, 0) AS BIGINT) AS prior_ratings,
           {s.mean("total", "n")} AS day_avg,
           {s.mean("sum(total) OVER w", "sum(n) OVER w")} AS prior_avg
    FROM days
    WINDOW w AS (PARTITION BY movie_id ORDER BY day
                 RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY n >= 20 AND 28 * n >= 5 * prior_ratings"""

MOVIE_RATING_SPREAD = f"""
    WITH {_MOVIE_RATINGS_CTE},
    lists AS (
        SELECT movie_id, count(*) AS n, list(rating ORDER BY rating) AS sorted,
               first(rating ORDER BY votes DESC, rating) AS common_rating,
               stddev_samp(rating) AS rating_stddev
        FROM (SELECT *, count(*) OVER (PARTITION BY movie_id, rating) AS votes FROM rated)
        GROUP BY movie_id HAVING count(*) >= 5)
    SELECT movie_id, n AS num_ratings, sorted[(n + 3) // 4] AS lower_quartile,
           sorted[(n + 1) // 2] AS median_rating, sorted[(3 * n + 3) // 4] AS upper_quartile,
           common_rating, rating_stddev
    FROM lists"""

RELEASE_DECADE_STATS = f"""
    WITH {s.CLEAN_RATINGS_CTE}, {s.MOVIES_CTE}
    SELECT CAST(year(day) AS INT) AS rating_year,
           CASE WHEN regexp_matches(title, '[(][0-9]{{4}}[)]$') THEN title[-5:-3] || '0s'
                ELSE 'unknown' END AS release_decade,
           count(DISTINCT movie_id) AS num_movies, count(*) AS num_ratings, {s.mean()} AS avg_rating
    FROM clean JOIN films USING (movie_id) GROUP BY rating_year, release_decade"""

POPULARITY_CONCENTRATION = f"""
    WITH {_MOVIE_RATINGS_CTE},
    ranked AS (
        SELECT *, count(*) OVER (PARTITION BY rating_year) AS n,
               sum(x) OVER (PARTITION BY rating_year) AS total,
               row_number() OVER w AS place, sum(x) OVER w - x AS above
        FROM (SELECT CAST(year(day) AS INT) AS rating_year, movie_id, count(*) AS x
              FROM rated GROUP BY ALL)
        WINDOW w AS (PARTITION BY rating_year ORDER BY x DESC, movie_id))
    SELECT rating_year, n AS num_movies, CAST(total AS BIGINT) AS num_ratings,
           sum(x) FILTER (place <= ceil(n / 100)) / total AS top_percent_share,
           count(*) FILTER (5 * above < 4 * total) AS movies_for_80_percent,
           sum((2 * (n + 1 - place) - n - 1) * x) / (n * total) AS gini
    FROM ranked GROUP BY rating_year, n, total"""

USER_ENGAGEMENT = f"""
    WITH {s.CLEAN_RATINGS_CTE}
    SELECT year_month, count(DISTINCT user_id) AS active_users, count(*) AS num_ratings,
           num_ratings / nullif(active_users, 0) AS ratings_per_user
    FROM clean GROUP BY year_month"""

CALENDAR_ROLLUP = f"""
    WITH {s.CLEAN_RATINGS_CTE}
    SELECT grain, period, count(*) AS num_ratings,
           count(*) FILTER (isodow(day) > 5) AS weekend_ratings,
           count(DISTINCT user_id) AS num_users, count(DISTINCT movie_id) AS num_movies,
           {s.mean()} AS avg_rating
    FROM (SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain,
                 unnest([year_month, year(day) || '-Q' || quarter(day), year_month[1:4], 'all'])
                     AS period
          FROM clean)
    GROUP BY grain, period"""

USER_PROFILES = f"""
    WITH {_USER_RATINGS_CTE}, {s.MOVIES_CTE},
    favourites AS (
        SELECT user_id, genre
        FROM (SELECT user_id, {s.EXPLODED_GENRE} AS genre FROM rated JOIN films USING (movie_id))
        GROUP BY user_id, genre
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1)
    SELECT user_id, count(*) AS num_ratings, count(DISTINCT movie_id) AS num_movies,
           count(DISTINCT day) AS active_days, min(rating_time) AS first_time,
           max(rating_time) AS last_time, {s.mean()} AS avg_rating, genre AS favourite_genre
    FROM rated LEFT JOIN favourites USING (user_id) GROUP BY user_id, genre"""

COHORT_RETENTION = f"""
    WITH {_ACTIVE_MONTHS_CTE},
    cohorts AS (SELECT cohort, count(DISTINCT user_id) AS cohort_users FROM active GROUP BY cohort)
    SELECT strftime(cohort, '%Y-%m') AS cohort_month,
           CAST(date_diff('month', cohort, month) AS INT) AS months_since,
           count(*) AS active_users, cohort_users, count(*) / cohort_users AS retention
    FROM active JOIN cohorts USING (cohort) GROUP BY cohort, month, cohort_users"""

USER_LIFECYCLE = f"""
    WITH {_ACTIVE_MONTHS_CTE},
    months AS (
        SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
        FROM active),
    states AS (
        SELECT month, cohort, cohort IS NOT NULL AS is_active, coalesce(stamp, FALSE) AS was_active
        FROM active
        FULL JOIN (SELECT user_id, month + INTERVAL 1 MONTH AS month, TRUE AS stamp FROM active)
            USING (user_id, month))
    SELECT strftime(month, '%Y-%m') AS year_month, count(*) FILTER (is_active) AS active_users,
           count(*) FILTER (cohort = month) AS new_users,
           count(*) FILTER (is_active AND was_active) AS retained_users,
           count(*) FILTER (cohort < month AND NOT was_active) AS returning_users,
           count(*) FILTER (was_active AND NOT is_active) AS lapsed_users
    FROM months LEFT JOIN states USING (month) GROUP BY month"""

ROLLING_ACTIVE_USERS = f"""
    WITH {_USER_RATINGS_CTE},
    calendar AS (
        SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE)
                   AS activity_date
        FROM rated)
    SELECT activity_date, count(DISTINCT user_id) FILTER (day = activity_date) AS users_1d,
           count(DISTINCT user_id) FILTER (day > activity_date - 7) AS users_7d,
           count(DISTINCT user_id) AS users_30d
    FROM calendar LEFT JOIN (SELECT DISTINCT user_id, day FROM rated)
        ON day BETWEEN activity_date - 29 AND activity_date
    GROUP BY activity_date"""

RATING_SESSIONS = f"WITH {s.CLEAN_RATINGS_CTE} {s.sessions('clean')}"

RATING_REVISIONS = f"""
    WITH {s.RATINGS_WITH_IDS_CTE}
    SELECT year_month, count(*) AS revised_pairs, count(*) FILTER (change > 0) AS raised,
           count(*) FILTER (change < 0) AS lowered, avg(change) AS mean_change
    FROM (
        SELECT max(year_month) AS year_month,
               last(rating ORDER BY rating_time, rating)
                   - first(rating ORDER BY rating_time, rating) AS change
        FROM known GROUP BY user_id, movie_id HAVING count(DISTINCT rating_time) > 1)
    GROUP BY year_month"""

MONTHLY_DIGEST = f"""
    WITH {s.CLEAN_RATINGS_CTE}, {s.MOVIES_CTE},
    charts AS (WITH chosen AS (SELECT * FROM clean) {s.ranking_reports("year_month")}),
    debuts AS (
        SELECT min(year_month) AS debut FROM clean WHERE user_id IS NOT NULL GROUP BY user_id),
    months AS (
        SELECT year_month AS label, strftime(min(day) - INTERVAL 1 MONTH, '%Y-%m') AS before,
               count(*) AS n, count(DISTINCT user_id) AS active_users, {s.mean()} AS avg_rating
        FROM clean GROUP BY year_month)
    SELECT label AS year_month, n AS num_ratings,
           n / (SELECT nullif(count(*), 0) FROM clean WHERE year_month = before) - 1 AS growth,
           active_users, (SELECT count(*) FROM debuts WHERE debut = label) AS new_users, avg_rating,
           (SELECT name FROM charts WHERE year_month = label AND place = 1
                                      AND report = 'top_10_movies_by_avg_rating') AS best_movie,
           (SELECT name FROM charts WHERE year_month = label AND place = 1
                                      AND report = 'top_5_genres_by_ratings') AS top_genre
    FROM months"""
