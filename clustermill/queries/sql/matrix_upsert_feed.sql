-- uses: entries, lines
SELECT row_id, if(row_id IN (SELECT row_id FROM matrix_targets), 'replaced', 'inserted') AS action,
    y, n_entries, abs_sum
FROM current_lines
UNION ALL
SELECT row_id, 'kept', y, count(value), coalesce(sum(abs(value)), 0)
FROM matrix_targets ANTI JOIN current_lines USING (row_id) LEFT JOIN entries USING (row_id)
GROUP BY row_id, y
