-- Each finite cell of the raw matrix once.
entries AS (SELECT DISTINCT row_id, col_id, value FROM matrix_cells WHERE isfinite(value))
