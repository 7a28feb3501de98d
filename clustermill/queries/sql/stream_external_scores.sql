-- uses: assigned, class_agreement
SELECT run_id, n_clusters_found, n_noise, coalesce(n_rows, 0) AS n_scored, ari, nmi
FROM (
    SELECT run_id, count(DISTINCT nullif(label, -1))::INTEGER AS n_clusters_found,
        count(*) FILTER (label = -1) AS n_noise
    FROM assigned
    GROUP BY run_id
) LEFT JOIN class_agreement USING (run_id)
