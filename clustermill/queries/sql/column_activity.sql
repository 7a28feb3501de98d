-- uses: entries
SELECT col_id, term, count(value) AS n_stored, count(nullif(value, 0)) AS n_nonzero,
    n_stored / (SELECT nullif(count(*), 0) FROM matrix_targets) AS share,
    n_stored = 0 AS is_empty, n_stored = (SELECT count(*) FROM matrix_targets) AS is_full
FROM matrix_columns LEFT JOIN entries USING (col_id)
GROUP BY col_id, term
