-- uses: records
SELECT run_seq, study_id, algorithm, representation, ari, runtime_sec FROM records
QUALIFY row_number() OVER (
    PARTITION BY study_id, algorithm, representation, param_n_clusters, param_random_state, param_eps,
        param_min_samples, param_metric
    ORDER BY finished_at DESC, run_seq DESC
) = 1
