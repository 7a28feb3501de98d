-- uses: records
WITH settings AS (
    SELECT unnest(['minibatch_kmeans', 'agglomerative', 'gmm', 'birch']) AS algorithm, k, NULL AS eps, NULL AS m
    FROM (SELECT unnest([2, 3, 5, 7]) AS k)
    UNION ALL
    SELECT 'dbscan', NULL, unnest([0.3, 0.5, 0.7, 1.0, 1.5])::DOUBLE, m FROM (SELECT unnest([5, 10]) AS m)
),
grid AS (
    SELECT *, if(algorithm IN ('minibatch_kmeans', 'gmm'), 42, NULL) AS seed,
        if(algorithm = 'dbscan' AND representation = 'full_sparse', 'cosine', NULL) AS metric,
        unnest((SELECT list(DISTINCT study_id) FROM records)) AS study_id
    FROM (SELECT *, unnest(['svd_100', 'svd_50', 'svd_20', 'full_sparse']) AS representation FROM settings)
    WHERE representation <> 'full_sparse' OR algorithm = 'minibatch_kmeans' OR eps < 1.5
)
SELECT study_id, concat_ws('_', algorithm, representation, 'n_clusters-' || k, 'random_state-' || seed,
        'eps-' || eps, 'min_samples-' || m, 'metric-' || metric) AS run_id,
    algorithm, representation
FROM (
    SELECT study_id, algorithm, representation, k, seed, eps, m, metric FROM grid
    EXCEPT
    SELECT study_id, algorithm, representation, param_n_clusters, param_random_state, param_eps, param_min_samples,
        param_metric
    FROM records
)
