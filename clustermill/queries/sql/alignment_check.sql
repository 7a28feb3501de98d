-- uses: points
WITH sources AS (
    SELECT 'representation' AS kind, rep AS name, row_id, n_copies, well_formed FROM vectors
    UNION ALL
    SELECT 'labels', run_id, row_id, count(*), true FROM run_labels GROUP BY run_id, row_id
),
counts AS (
    SELECT kind, name, count(*) AS n_rows, sum(n_copies - 1)::BIGINT AS n_repeats,
        (SELECT count(*) FROM point_targets) - count(t.row_id) AS n_missing,
        count(*) - count(t.row_id) AS n_extra, count(*) FILTER (NOT well_formed) AS n_malformed
    FROM sources s LEFT JOIN point_targets t ON t.row_id = s.row_id
    GROUP BY kind, name
)
SELECT *, greatest(n_repeats, n_missing, n_extra, n_malformed) = 0 AS aligned FROM counts
