-- uses: lines
SELECT l.line_id, l.row_id, coalesce(problem, if(c.line_id IS NULL, 'superseded', 'stored')) AS status,
    c.y, n_entries, abs_sum
FROM checked_lines l LEFT JOIN current_lines c ON c.line_id = l.line_id
