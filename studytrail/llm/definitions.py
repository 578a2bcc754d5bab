"""DuckDB reference queries that validate the parts of the job outputs expressible in plain SQL."""

_ASCII_LOWER_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# DuckDB has no built-in CRC-32, so compute it bitwise over the id's digits, eight steps per digit.
_CRC32_OF_ID = """xor(4294967295, list_reduce(
    flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR digit IN split(doc_id::TEXT, '')]),
    lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384), 4294967295))"""

EXACT_CONTAMINATION = rf"""
WITH texts AS (
    SELECT *, regexp_extract_all({_ASCII_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT row_number() OVER () AS doc, doc_id, text FROM documents
        UNION ALL BY NAME SELECT item_id, text FROM benchmark
    )
), windows AS (
    SELECT item_id, least(len(words), 13) AS width,
        array_to_string(words[first : first + 12], ' ') AS phrase
    FROM texts, generate_series(1, greatest(len(words) - 12, 1)) AS starts(first)
    WHERE doc IS NULL AND len(words) > 0
), runs AS (
    SELECT doc, first, width, array_to_string(words[first : first + width - 1], ' ') AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows),
        generate_series(1, len(words) - width + 1) AS starts(first)
    WHERE doc IS NOT NULL
), hits AS (
    SELECT doc, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::TEXT, ',' ORDER BY item_id::TEXT) AS items
    FROM runs JOIN windows USING (phrase, width), range(first, first + width) AS places(place)
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc)
WHERE doc IS NOT NULL
"""

UNIGRAM_SCORES = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS doc, doc_id, text,
        {_CRC32_OF_ID} % 10 IS NOT DISTINCT FROM 0 AS held_out
    FROM documents
), tokens AS (
    SELECT doc, doc_id, held_out,
        unnest(regexp_extract_all({_ASCII_LOWER_SQL}, '[^\x20\x09-\x0D]+') || [' ']) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), sizes AS (
    SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), sizes
GROUP BY doc, doc_id, held_out, train_tokens
"""

TEXT_QUALITY_MEASURES = r"""
WITH texts AS (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), twins AS (
    SELECT doc, first FROM texts, generate_series(1, len(words) - 7) AS starts(first)
    QUALIFY count(*) OVER (PARTITION BY doc, words[first : first + 7]) > 1
), repeats AS (
    SELECT doc, count(DISTINCT place) AS repeated
    FROM twins, range(first, first + 8) AS places(place)
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc)
"""
