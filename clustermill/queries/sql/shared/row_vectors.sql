-- Every matrix row with its non-zero entries in column order.
row_vectors AS (
    SELECT row_id, y, coalesce(list((col_id, value) ORDER BY col_id) FILTER (value <> 0), []) AS vector
    FROM matrix_targets LEFT JOIN entries USING (row_id)
    GROUP BY ALL
)
