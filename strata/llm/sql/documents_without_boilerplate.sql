-- Each text without the lines that over 2%, and at least five, of its source's distinct texts have.
WITH site_pages AS (
    SELECT source, text, row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS pages
    FROM (SELECT DISTINCT source, text FROM documents WHERE text IS NOT NULL)
),
page_lines AS (
    SELECT
        source,
        md5(text) AS digest,
        page,
        pages,
        unnest(string_split(text, chr(10))) AS line,
        unnest(range(len(string_split(text, chr(10))))) AS place
    FROM site_pages
),
trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM page_lines
),
judged AS (
    SELECT
        *,
        count(DISTINCT page) OVER (PARTITION BY source, bare) AS pages_with_line,
        bare <> '' AND pages_with_line >= 5 AND pages_with_line * 100 > 2 * pages AS is_boilerplate
    FROM trimmed
),
cleaned AS (
    SELECT
        source,
        digest,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '') AS text,
        count(*) FILTER (is_boilerplate) AS n_lines_removed
    FROM judged
    GROUP BY source, digest
)
SELECT d.doc_id, d.source, c.text, coalesce(c.n_lines_removed, 0) AS n_lines_removed
FROM documents AS d
LEFT JOIN cleaned AS c ON c.source IS NOT DISTINCT FROM d.source AND c.digest = md5(d.text)
