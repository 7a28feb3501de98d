-- uses: assigned, sparse_entries
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, label) AS size
    FROM assigned SEMI JOIN point_targets USING (row_id)
    WHERE rep = 'full_sparse'
)
SELECT run_id, label,
    row_number() OVER (PARTITION BY run_id, label ORDER BY count(*) DESC, col_id)::INTEGER AS position,
    col_id, term, count(*) AS n_points, sum(value) / size AS mean_value
FROM members JOIN sparse_entries USING (row_id) LEFT JOIN matrix_columns USING (col_id)
GROUP BY run_id, label, size, col_id, term
QUALIFY position <= 10
