-- uses: lines
SELECT col_id, count(*) AS n_stored, count(nullif(value, 0)) AS n_nonzero,
    coalesce(nullif(max(abs(value)), 0), 1) AS divisor
FROM (SELECT unnest(col_ids) AS col_id, unnest(vals) AS value FROM valid_lines)
GROUP BY col_id
