"""Reference DuckDB SQL for the corpus query columns that have an exact specification."""

BASE_LICENSE_PHRASES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
phrases(label, phrase) AS (
    VALUES ('mit', 'under the mit license'), ('apache-2', 'apache license version 2'), ('cc-by-nc', 'cc by nc')),
ahead AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS following
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split)),
places AS (SELECT doc_id, place, label FROM ahead JOIN phrases ON starts_with(following, phrase || ' '))
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id, n_words"""

URL_VERDICTS = """
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules(domain, prefix, decision) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block'))
SELECT page_id, host, path, domain || prefix AS rule, coalesce(decision, IF(host = '', 'block', 'allow')) AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

BASE_TEXT_COUNTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS content, regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS members
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)),
repeated AS (FROM windows WHERE len(members) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, members) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word_no FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(content, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""
