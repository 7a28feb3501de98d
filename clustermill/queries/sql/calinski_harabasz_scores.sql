-- uses: points, assigned, centroids
WITH apart AS (
    SELECT run_id, rep, size * (mean - sum(size * mean) OVER run / sum(size) OVER run) ** 2 AS squares
    FROM coordinates
    WINDOW run AS (PARTITION BY run_id, rep, axis)
)
SELECT run_id, rep, n_points, n_groups, within_ss, between_ss, CASE
    WHEN NOT scoreable THEN NULL
    WHEN within_ss = 0 THEN 1
    ELSE (between_ss / (n_groups - 1)) / (within_ss / (n_points - n_groups))
END AS calinski_harabasz
FROM shapes
JOIN (SELECT run_id, rep, sum(squares) AS within_ss FROM centroids GROUP BY ALL) USING (run_id, rep)
JOIN (SELECT run_id, rep, sum(squares) AS between_ss FROM apart GROUP BY ALL) USING (run_id, rep)
