"""DuckDB reference implementations of the corpus queries expressible in SQL, kept simple for cross-checking."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

NEAR_COPY_GROUPS = rf"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
words AS (SELECT doc_id, unnest({_WORDS}) AS word, generate_subscripts({_WORDS}, 1) AS place FROM lowered),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER run AS shingle FROM words
    WINDOW run AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER run = 5 OR place = 1),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle)
    WHERE a.doc_id != b.doc_id GROUP BY ALL),
links AS (
    SELECT one, other FROM shared s JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * s.n >= 75 * (a.n + b.n - s.n)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles,
    (SELECT min(reached) FROM reach r WHERE r.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes"""

EXACT_COPY_GROUPS = r"""
SELECT doc_id, first(doc_id) OVER (copies ORDER BY n_code_points DESC, doc_id) AS keep_id,
    count(*) OVER copies AS group_size, keep_id = doc_id AS kept, sha256(bare) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS n_code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents)
WINDOW copies AS (PARTITION BY bare)"""

RULE_VERDICTS = rf"""
WITH words AS (SELECT doc_id, unnest({_WORDS}) AS word, generate_subscripts({_WORDS}, 1) AS place FROM documents),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER run AS spelt FROM words
    WINDOW run AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER run = 8),
repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, spelt) > 1), range(8) steps(step) GROUP BY doc_id),
split AS (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS text FROM documents),
lines AS (
    SELECT *, list_transform({_WORDS}, lambda word: regexp_replace(lower(word), '[0-9]+', '0', 'g')) AS plain
    FROM split WHERE len(plain) > 0),
judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, plain) AS n_documents,
        n_documents > 100 OR n_documents >= 5 AND n_documents > 0.02 * count(DISTINCT doc_id) OVER (PARTITION BY source)
            AS removed
    FROM lines),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT text) AS n_dup, count(*) FILTER (removed) AS n_lines,
        sum(len(plain)) FILTER (removed) AS n_lost
    FROM judged GROUP BY doc_id),
signals AS (
    SELECT doc_id, len({_WORDS}) AS n_words, length(coalesce(array_to_string({_WORDS}, ''), '')) AS word_chars,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup, 0) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        coalesce(n_lines, 0) AS n_removed_lines, coalesce(n_lost, 0)::BIGINT AS n_removed_words,
        n_removed_words > 0 AND (n_words - n_removed_words < 20 OR 2 * n_removed_words > n_words) AS depleted
    FROM documents LEFT JOIN repeated USING (doc_id) LEFT JOIN by_line USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT (base_failed OR depleted) AS kept, depleted, n_removed_lines, n_removed_words
FROM signals"""

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads"""
