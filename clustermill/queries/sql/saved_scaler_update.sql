-- uses: entries
SELECT col_id, divisor AS old_divisor, max(abs(value)) AS max_abs,
    coalesce(nullif(greatest(divisor, max_abs), 0), 1) AS new_divisor,
    if(divisor IS NULL, NULL, count(*) FILTER (abs(value) > divisor)) AS n_beyond
FROM saved_projection FULL JOIN entries USING (col_id)
GROUP BY col_id, divisor
