-- uses: records
SELECT run_seq, study_id, 'dbscan_' || representation || '_grid' AS table_name, row_number() OVER (
        PARTITION BY study_id, representation ORDER BY param_min_samples, param_eps, run_seq)::INTEGER AS position,
    ari, nmi, silhouette
FROM records
WHERE by_density
UNION ALL
SELECT run_seq, study_id, algorithm || '_k_grid', row_number() OVER (
        PARTITION BY study_id, algorithm ORDER BY representation, param_n_clusters, run_seq)::INTEGER,
    ari, nmi, silhouette
FROM records
WHERE by_count
