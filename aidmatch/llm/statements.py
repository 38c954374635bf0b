"""Reference DuckDB SQL for three of the queries. Expects a ``documents`` table with unique ids."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

RULE_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)), lambda x: x ~ '.*[^\x20\x09-\x0D].*') AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, words[place:place + 4]) AS occurrences
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 3)) AS place FROM split)
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS covered
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word FROM windows WHERE occurrences > 1)
    GROUP BY doc_id
), measured AS (
    SELECT *, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words
    FROM split LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed
           AND 100 * n_symbols <= 10 * n_words
           AND 100 * len(regexp_extract_all(text, '\p{{Lu}}\p{{Lu}}+')) <= 30 * n_words
           AND 100 * len(regexp_extract_all(text, '[0-9]')) <= 50 * word_chars
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 100 * n_dup_lines <= 80 * len(lines)
           AND 100 * len(list_filter(lines, lambda x: suffix(x, '...') OR suffix(x, '…'))) <= 50 * len(lines) AS kept
FROM measured
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), split AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM lowered
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle
    FROM (SELECT doc_id, words, unnest(range(1, greatest(len(words) - 3, 2))) AS place FROM split WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS via FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON via = one
)
SELECT doc_id, n_shingles, min(via) AS component_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

REPEATED_WORDS = f"""
WITH split AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), windows AS (
    SELECT doc_id, place, min(doc_id) OVER (PARTITION BY array_to_string(words[place:place + 49], ' ')) AS earliest
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 48)) AS place FROM split)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM windows WHERE earliest < doc_id
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""
