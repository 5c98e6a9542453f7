SELECT *, if("rows" > 0, 'PASS', 'FAIL') AS status
FROM gold_row_counts
ORDER BY tbl
