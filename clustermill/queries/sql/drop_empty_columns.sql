-- uses: entries
SELECT row_id, col_id, dense_rank() OVER (ORDER BY col_id) - 1 AS new_col_id, value FROM entries
