-- uses: entries
SELECT row_id, y, coalesce(col_ids, []) AS col_ids, coalesce(vals, []) AS vals
FROM matrix_targets LEFT JOIN (
    SELECT row_id, list(col_id ORDER BY col_id) AS col_ids, list(value ORDER BY col_id) AS vals
    FROM entries
    GROUP BY row_id
) USING (row_id)
