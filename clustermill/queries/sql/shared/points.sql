-- Each dense point once, if it is the R finite numbers that svd_R calls for.
vectors AS (
    SELECT rep, row_id, x, count(*) AS n_copies, try_cast(regexp_extract(rep, '^svd_([0-9]+)$', 1) AS INTEGER) AS r,
        coalesce(len(x) = r AND len([v FOR v IN x IF isfinite(v)]) = r, false) AS well_formed
    FROM dense_points
    GROUP BY rep, row_id, x
),
points AS (SELECT rep, row_id, x FROM vectors WHERE well_formed)
