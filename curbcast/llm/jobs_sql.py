"""DuckDB queries for the corpus jobs whose results can be expressed in SQL."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

GROUP_NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, {_WORD}) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)), lambda i: words[i:i + 4]
    )) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), postings AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reachable JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""

JUDGE_DOCUMENTS = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words
    FROM documents
), lines AS (
    SELECT doc_id, count(*) - 1 AS again, len(regexp_extract_all(line, {_WORD})) AS size
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM split)
    GROUP BY doc_id, line
), repeated_lines AS (
    SELECT doc_id, sum(again)::BIGINT AS extra_lines, sum(again * size) AS extra_words
    FROM lines WHERE size > 0 GROUP BY doc_id
), windows AS (
    SELECT doc_id, unnest(list_transform(
        generate_series(1, len(words) - 2), lambda i: {{place: i, phrase: words[i:i + 2]}}
    ), max_depth := 2) FROM split
), repeated_words AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) s(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(body) - length(regexp_replace(body, {_WORD}, '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(extra_lines, 0) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND 10 * extra_words <= 3 * n_words AND 4 * n_symbols <= n_words
        AND 2 * len(regexp_extract_all(body, '[A-Z]')) <= word_chars
        AND 2 * len(regexp_extract_all(body, '[0-9]')) <= word_chars
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM split LEFT JOIN repeated_lines USING (doc_id) LEFT JOIN repeated_words USING (doc_id)
"""
