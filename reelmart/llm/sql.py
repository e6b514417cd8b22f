"""What some of the queries return, stated plainly for DuckDB. The tests compare the two."""

_WORDS_SQL = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )
"""

PAGE_RECORDS = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    originals AS (
        SELECT *, CASE WHEN strlen(payload) >= 1000
            THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
        FROM payloads
    )
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
    FROM originals
"""

BENCHMARK_HITS = f"""
    WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark WHERE item_id IS NOT NULL),
    windows AS (
        SELECT item_id, least(len(words), 10) AS size,
            unnest([array_to_string(words[first : first + 9], ' ')
                FOR first IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
        FROM items WHERE len(words) > 0
    ),
    spans AS (
        SELECT doc_id, size, unnest(generate_series(1, len(words) - size + 1)) AS place,
            unnest([array_to_string(words[first : first + size - 1], ' ')
                FOR first IN generate_series(1, len(words) - size + 1)]) AS phrase
        FROM texts, (SELECT DISTINCT size FROM windows)
    ),
    hit_words AS (
        SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + size)) AS word
        FROM spans JOIN windows USING (phrase, size)
    ),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
            string_agg(DISTINCT item, ',' ORDER BY item) AS item_list
        FROM hit_words GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
        coalesce(n_items, 0) AS n_items, sha256(coalesce(item_list, '')) AS items_sha256,
        n_hit IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)
"""

# The columns of the licence scan that count bare mentions.
LICENSE_MENTIONS = f"""
    WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    phrases(label, phrase) AS (
        VALUES ('cc-by', ['cc', 'by']), ('gpl', ['general', 'public', 'license']),
            ('reserved', ['all', 'rights', 'reserved'])
    ),
    places AS (
        SELECT doc_id, label, unnest([first FOR first IN range(len(words))
            IF words[first + 1 : first + len(phrase)] = phrase]) AS place
        FROM texts, phrases
    )
    SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
        min(place) AS first_word, max(place) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM texts LEFT JOIN places USING (doc_id)
    GROUP BY doc_id
"""
