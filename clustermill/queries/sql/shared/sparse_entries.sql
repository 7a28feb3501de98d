-- The non-zero entries of the sparse points that have a target.
sparse_entries AS (
    SELECT DISTINCT row_id, col_id, value
    FROM sparse_points SEMI JOIN point_targets USING (row_id)
    WHERE isfinite(value) AND value <> 0
)
