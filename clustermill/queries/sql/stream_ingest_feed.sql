-- uses: lines
SELECT row_id, line_id, y, col_ids, vals FROM current_lines
