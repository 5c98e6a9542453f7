SELECT *, if("rows" > 0, 'OK', 'EMPTY') AS status
FROM gold_row_counts
ORDER BY tbl
