-- The best record of each model per study and metric, with its places in the bar charts.
best_per_model AS (
    SELECT study_id, measure AS metric, algorithm, representation, run_seq, value, runtime_sec FROM measured
    WHERE measure <> 'n_noise'
    QUALIFY row_number() OVER (
        PARTITION BY study_id, measure, algorithm, representation ORDER BY value DESC, run_seq) = 1
),
bars AS (
    SELECT * EXCLUDE (runtime_sec), algorithm || chr(10) || representation AS model_label,
        row_number() OVER (PARTITION BY study_id, metric ORDER BY value DESC, run_seq)::INTEGER AS position,
        runtime_sec,
        if(metric = 'ari' AND runtime_sec IS NOT NULL, row_number() OVER (
            PARTITION BY study_id, metric ORDER BY runtime_sec DESC NULLS LAST, run_seq
        ), NULL)::INTEGER AS runtime_position
    FROM best_per_model
)
