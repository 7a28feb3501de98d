-- Each run record once, with missing numbers as null and the name of its run.
typed_records AS (
    SELECT DISTINCT * REPLACE (
        if(isfinite(silhouette), silhouette, NULL) AS silhouette,
        if(isfinite(davies_bouldin), davies_bouldin, NULL) AS davies_bouldin,
        if(isfinite(calinski_harabasz), calinski_harabasz, NULL) AS calinski_harabasz,
        if(isfinite(ari), ari, NULL) AS ari,
        if(isfinite(nmi), nmi, NULL) AS nmi,
        if(isfinite(runtime_sec), runtime_sec, NULL) AS runtime_sec,
        if(isfinite(param_eps), param_eps, NULL) AS param_eps,
        try_cast(param_n_clusters AS INTEGER) AS param_n_clusters,
        try_cast(param_random_state AS INTEGER) AS param_random_state,
        try_cast(param_min_samples AS INTEGER) AS param_min_samples
    )
    FROM run_metrics
),
records AS (
    SELECT *, algorithm || '_' || representation || '_' || nullif(concat_ws('_',
        'n_clusters-' || param_n_clusters, 'random_state-' || param_random_state, 'eps-' || param_eps,
        'min_samples-' || param_min_samples, 'metric-' || param_metric), '') AS run_id,
        algorithm = 'dbscan' AND param_eps IS NOT NULL AND param_min_samples IS NOT NULL AS by_density,
        algorithm IN ('minibatch_kmeans', 'agglomerative', 'gmm', 'birch') AND param_n_clusters IS NOT NULL AS by_count
    FROM typed_records
),
measured AS (
    SELECT * FROM (
        SELECT *, unnest(['ari', 'nmi', 'silhouette', 'n_noise']) AS measure,
            unnest([ari, nmi, silhouette, n_noise::DOUBLE]) AS value
        FROM records
    ) WHERE value IS NOT NULL
)
