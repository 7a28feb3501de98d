-- uses: entries
SELECT y, count(*) AS n_rows, count(*) / (SELECT count(*) FROM matrix_targets) AS share, sum(n)::BIGINT AS n_entries,
    count(*) FILTER (n = 0) AS n_empty_rows, max(n) AS max_entries,
    1 - sum(n) / (count(*) * (SELECT nullif(count(*), 0) FROM matrix_columns)) AS sparsity
FROM (SELECT y, count(value) AS n FROM matrix_targets LEFT JOIN entries USING (row_id) GROUP BY row_id, y)
GROUP BY y
