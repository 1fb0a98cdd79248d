"""Brute-force DuckDB reference queries that the tests use to validate some of the corpus reports."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_LOWER_ASCII = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

# Connected components. Requires an edge list "links" (one, other) with each edge in both directions.
_COMPONENTS = """
reached AS (SELECT one, other FROM links UNION SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other),
components AS (SELECT one, min(other) AS component_id FROM reached GROUP BY one)"""

DOCUMENT_GROUPS = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_LOWER_ASCII}), {_WORD}) AS words FROM documents
),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 2, least(len(words), 1))),
        lambda n: concat_ws(' ', words[n + 1], words[n + 2], words[n + 3])
    )) AS shingles
    FROM worded
),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),{_COMPONENTS}
SELECT doc_id, len(shingles) AS n_shingles, coalesce(component_id, doc_id) AS component_id,
       coalesce(component_id, doc_id) = doc_id AS kept
FROM sets LEFT JOIN components ON one = doc_id
"""

REMAINING_LINES = f"""
WITH lines AS (
    SELECT doc_id, (generate_subscripts(parts, 1) - 1)::INT AS line_no, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
sets AS (SELECT doc_id, line_no, list_distinct(regexp_extract_all(line, {_WORD})) AS words FROM lines),
held AS (SELECT doc_id, line_no, len(words) AS size, unnest(words) AS word FROM sets),
repeats AS (
    SELECT DISTINCT a.doc_id, a.line_no, true AS is_repeat
    FROM held a JOIN held b
        ON a.word = b.word AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
        AND (b.doc_id < a.doc_id OR b.doc_id = a.doc_id AND b.line_no < a.line_no)
    GROUP BY a.doc_id, a.line_no, a.size, b.doc_id, b.line_no, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
)
SELECT doc_id, count(is_repeat) AS n_removed_lines,
       if(count(line) = 0, NULL,
          coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_repeat IS NULL), '')) AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN repeats USING (doc_id, line_no)
GROUP BY doc_id
"""

URL_VERDICTS = f"""
WITH parts AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER_ASCII}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
judged AS (
    SELECT *, list_filter(
        ['www.example.com/en/', 'example.com/en/', 'net/es/', 'net/fr/', 'com/'],
        lambda r: ends_with('.' || host, '.' || split_part(r, '/', 1)) AND starts_with(path, r[strpos(r, '/'):])
    )[1] AS rule,
    list_filter(
        ['casino', 'poker', 'pills', 'adult', 'spam', 'porn', 'bets', 'xxx', 'ads'],
        lambda word: list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)
    )[1] AS word
    FROM parts
)
SELECT page_id, host, path, rule,
       if(coalesce(rule IN ('com/', 'www.example.com/en/'), word IS NULL), 'allow', 'block') AS verdict,
       coalesce(rule, '*^' || word || '^*') AS pattern
FROM judged
"""
