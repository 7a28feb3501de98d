-- The best value of each metric at each number of clusters.
curves AS (
    SELECT study_id, algorithm, measure AS metric, representation, param_n_clusters AS n_clusters, max(value) AS value,
        row_number() OVER (
            PARTITION BY study_id, algorithm, measure, representation ORDER BY param_n_clusters)::INTEGER AS position,
        if(measure = 'silhouette', 'Silhouette', upper(measure)) AS axis_name
    FROM measured
    WHERE by_count AND measure <> 'n_noise'
    GROUP BY study_id, algorithm, measure, representation, param_n_clusters
)
