-- The first release of freshly loaded gold, which only an empty table can block.
WITH sizes AS (
    SELECT tbl, "rows" AS built_rows, count(DISTINCT row_key) AS held_rows
    FROM gold_row_counts
    LEFT JOIN violating_rows USING (tbl)
    GROUP BY tbl, "rows"
),
judged AS (
    SELECT *, bool_and(built_rows > held_rows) OVER () AS passes FROM sizes
)
SELECT
    tbl,
    built_rows,
    held_rows,
    if(passes, built_rows - held_rows, 0) AS released_rows,
    if(passes, 'RELEASED', 'BLOCKED') AS outcome
FROM judged
