-- uses: entries
SELECT row_id, col_id, value / divisor AS scaled, divisor
FROM (SELECT *, coalesce(nullif(max(abs(value)) OVER (PARTITION BY col_id), 0), 1) AS divisor FROM entries)
