-- uses: entries, row_vectors
SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS n_rows, len(vector) AS n_nonzero,
    count(DISTINCT y) AS n_classes
FROM row_vectors
GROUP BY vector
HAVING count(*) > 1
