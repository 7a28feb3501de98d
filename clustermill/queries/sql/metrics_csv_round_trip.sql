-- uses: records
SELECT * EXCLUDE (finished_at) REPLACE (
    nullif(algorithm, '') AS algorithm, nullif(representation, '') AS representation,
    nullif(input_type, '') AS input_type, nullif(model_save_error, '') AS model_save_error,
    nullif(param_metric, '') AS param_metric
)
FROM typed_records
