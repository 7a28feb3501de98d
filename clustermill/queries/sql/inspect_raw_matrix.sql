-- uses: entries, row_vectors
WITH usage AS (SELECT count(value) AS n FROM matrix_columns LEFT JOIN entries USING (col_id) GROUP BY col_id),
totals AS (
    SELECT (SELECT count(*) FROM matrix_targets) AS "rows", (SELECT count(*) FROM matrix_columns) AS "columns",
        (SELECT count(*) FROM entries) AS stored_entries,
        (SELECT count(*) FROM entries WHERE value <> 0) AS nonzero_entries,
        (SELECT count(DISTINCT vector) FROM row_vectors) AS unique_rows,
        (SELECT count(*) FROM usage WHERE n = 0) AS empty_columns,
        (SELECT count(*) FROM usage WHERE n = (SELECT count(*) FROM matrix_targets)) AS full_columns,
        (SELECT count(*) FROM matrix_targets WHERE y IS NULL) AS unlabelled_rows
)
SELECT measure, value::DOUBLE AS value FROM (UNPIVOT totals ON COLUMNS(*) INTO NAME measure VALUE value)
UNION ALL SELECT 'sparsity', 1 - stored_entries / nullif("rows" * "columns", 0) FROM totals
UNION ALL SELECT 'duplicate_rows', "rows" - unique_rows FROM totals
UNION ALL SELECT 'class:' || y, count(*) FROM matrix_targets WHERE y IS NOT NULL GROUP BY y
