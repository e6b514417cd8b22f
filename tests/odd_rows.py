"""SQL for synthetic edge-case rows added to the sample tables. Some are deliberately malformed."""

_LARGEST_ID = 2**63 - 1
_MARCH_2023 = 1677628800

EDGE_CASE_ROWS = {
    "movies": [
        "SELECT * FROM movies WHERE movie_id % 5 = 0",
        f"""VALUES
            (NULL, NULL, NULL), ({_LARGEST_ID}, 'Edge (1999)', '|'), (-7, 'Below (0999) ', 'A||A|'),
            (0, '   ', ''), (1, 'Tie', NULL), (1, ' Tie ', ''), (1, 'tie', 'Farce'), (2, NULL, 'X'),
            (3, 'Say "Go", Then' || chr(10) || 'Wait (2001)', 'Farce,Dark|Farce|Farce'),
            (4, 'Tab (2001)' || chr(9), '😀|～'), (5, 'Line (2001)' || chr(10), 'Farce'),
            (6, 'ÉCHO' || chr(160) || ' (1990)', 'Farce'), (7, 'écho (1990)', 'Farce')""",
    ],
    "ratings": [
        "SELECT * FROM ratings WHERE rating_timestamp % 19 = 0",
        "SELECT * REPLACE (NULL AS user_id) FROM ratings WHERE rating_timestamp % 23 = 0",
        "SELECT * REPLACE (NULL AS movie_id) FROM ratings WHERE rating_timestamp % 29 = 0",
        # Skewed key: one account has a third of the rows.
        "SELECT * REPLACE (-1 AS user_id) FROM ratings WHERE rating_timestamp % 2 = 0",
        f"""SELECT {_LARGEST_ID} - n, movie, 5.0 - (n % 2) * 0.5, {_MARCH_2023} + n * 1800
            FROM range(7) users(n), unnest([{_LARGEST_ID}, -7, 0, 1, 2, 3, 4, 5, 6]) ids(movie)""",
        """VALUES (NULL, NULL, NULL, NULL), (1, 1, -9.9, 1600000000), (1, 1, 9.9, 1600000000),
                  (1, 1, NULL, 1600000000), (NULL, NULL, 3.3, 1546300800)""",
    ],
    "rating_feed": [
        "SELECT * FROM rating_feed WHERE event_id % 7 = 0",
        f"""VALUES
            (-1, NULL, NULL, NULL, NULL, TIMESTAMPTZ '2024-11-05 00:00:00+00'),
            (-2, 1, 3, 2.0, {_MARCH_2023}, TIMESTAMPTZ '2024-07-31 23:59:59.999999+00'),
            (-3, 1, 3, 4.0, {_MARCH_2023}, TIMESTAMPTZ '2024-08-01 00:00:00+00'),
            (-4, 1, 3, 5.0, {_MARCH_2023} - 1800, TIMESTAMPTZ '2024-09-01 00:00:00+00')""",
    ],
    "movie_snapshots": [
        """VALUES
            (NULL, NULL, NULL, DATE '2024-03-15'), (1, 'A', NULL, DATE '2024-01-01'),
            (1, ' A', NULL, DATE '2024-02-01'), (1, 'A', '', DATE '2024-03-01'),
            (1, 'A', '', DATE '2024-05-01'), (1, NULL, '', DATE '2024-05-01')""",
    ],
    "movie_csv_lines": [
        """VALUES
            (-1, 1, 'genres,"movie_id"'), (-1, 2, '"",12,surplus'), (-1, 3, ''), (-1, 4, ' '),
            (-1, 5, 'A\\,1.0'), (-1, 6, 'NA,9223372036854775808'), (-2, 1, 'movieId')""",
    ],
    "rating_csv_lines": [
        """VALUES
            (-1, 1, ''), (-1, 2, ',,,'), (-1, 3, '+1," -2 ",.45,""'), (-1, 4, '1,2,-9.94,5'),
            (-2, 1, 'x'), (-2, 2, '1,2,9.95,5'), (-2, 3, '1,"2,3,4'), (-2, 4, '1,2,"3,5",4'),
            (-2, 5, '1,2,1e0,4'), (-2, 6, '9223372036854775808,2,3,4'), (-3, 1, 'only a header')""",
    ],
    "report_runs": [
        """VALUES
            (-1, TIMESTAMPTZ '2019-01-01 00:00:00+00', NULL, NULL, TRUE),
            (-2, TIMESTAMPTZ '2019-02-01 00:00:00+00', '', '', FALSE),
            (-3, TIMESTAMPTZ '2019-02-01 00:00:00+00', NULL, 'x', FALSE),
            (-4, TIMESTAMPTZ '2024-04-01 00:00:00+00', '0001-1', '9999-12-31', FALSE),
            (-5, TIMESTAMPTZ '2024-04-01 00:00:00+00', '2023-03' || chr(10), NULL, FALSE)""",
    ],
    "report_ledger": ["SELECT * FROM report_ledger WHERE year_month < '2020-06'"],
}
