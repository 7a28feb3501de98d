-- uses: lines
WITH pairs AS (
    SELECT * FROM (SELECT line_id, unnest(col_ids) AS col_id, unnest(vals) AS value FROM valid_lines)
    JOIN saved_projection USING (col_id)
),
terms AS (
    SELECT line_id, generate_subscripts(weights, 1) AS axis, value / divisor * unnest(weights) AS term FROM pairs
),
projected AS (
    SELECT line_id, list(total ORDER BY axis) AS x, max(n) AS n_used
    FROM (SELECT line_id, axis, sum(term) AS total, count(*) AS n FROM terms GROUP BY ALL)
    GROUP BY line_id
)
SELECT line_id, row_id, label, list_distance(coalesce(x, [0::DOUBLE FOR i IN range(20)]), centre) AS distance,
    len(vals) - coalesce(n_used, 0) AS n_unknown
FROM (SELECT *, 'svd_20' AS rep, 7 AS n_clusters FROM valid_lines)
LEFT JOIN projected USING (line_id)
JOIN saved_centres USING (rep, n_clusters)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY distance, label) = 1
