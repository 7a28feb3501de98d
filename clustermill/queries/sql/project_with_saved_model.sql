-- uses: entries
WITH terms AS (
    SELECT row_id, generate_subscripts(weights, 1) AS axis, value / divisor * unnest(weights) AS term
    FROM entries JOIN saved_projection USING (col_id)
),
projected AS (
    SELECT row_id, list(total ORDER BY axis) AS x
    FROM (SELECT row_id, axis, sum(term) AS total FROM terms GROUP BY ALL)
    GROUP BY row_id
),
counts AS (
    SELECT row_id, count(divisor) AS n_used, count(value) - count(divisor) AS n_unknown
    FROM matrix_targets LEFT JOIN entries USING (row_id) LEFT JOIN saved_projection USING (col_id)
    GROUP BY row_id
)
SELECT row_id, coalesce(x, [0::DOUBLE FOR i IN range(20)]) AS x, n_used, n_unknown
FROM counts LEFT JOIN projected USING (row_id)
