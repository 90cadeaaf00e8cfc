"""DuckDB reference queries for testing the text jobs, covering the columns expressible in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATES_SQL = r"""
WITH normalized AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM normalized
WINDOW ranked AS (PARTITION BY content ORDER BY size DESC, doc_id NULLS FIRST)
"""

LICENSE_PHRASES_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), ahead AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER run AS wording
    FROM numbered
    WINDOW run AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 3 FOLLOWING)
), found AS (
    SELECT doc_id, place, label
    FROM ahead JOIN (
        VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'),
            ('cc by nc ', 'cc-by-nc')
    ) AS phrases(phrase, label) ON starts_with(wording, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
GROUP BY doc_id
"""

QUALITY_MEASURES_SQL = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER run AS five
    FROM numbered
    WINDOW run AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM windows
    WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

URL_RULES_SQL = f"""
WITH split AS (
    SELECT page_id, regexp_extract(url, '://([^/?#]*)', 1) AS text,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), parts AS (
    SELECT page_id, {_LOWERCASE_TEXT_SQL} AS host, path FROM split
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
) AS rules(domain, prefix) ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""
