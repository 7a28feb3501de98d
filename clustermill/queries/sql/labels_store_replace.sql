-- uses: points, assigned, nearest_centres
WITH fresh AS (
    SELECT 'minibatch_kmeans_svd_20_n_clusters-' || n_clusters || '_random_state-42' AS run_id, row_id, label
    FROM nearest_centres
    WHERE rep = 'svd_20'
)
SELECT run_id, label, count(*) AS n_rows, min(row_id) AS first_row_id, true AS rewritten FROM fresh GROUP BY ALL
UNION ALL
SELECT run_id, label, count(*), min(row_id), false FROM assigned ANTI JOIN fresh USING (run_id) GROUP BY ALL
