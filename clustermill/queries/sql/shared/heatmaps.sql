-- Every cell of every DBSCAN heat map.
filled_cells AS (
    SELECT study_id, representation, measure, param_min_samples AS min_samples, param_eps AS eps, max(value) AS value
    FROM measured
    WHERE by_density AND measure <> 'silhouette'
    GROUP BY ALL
),
heatmaps AS (
    SELECT study_id, representation, measure, min_samples, eps, value, CASE
        WHEN value IS NULL THEN 'nan'
        WHEN measure = 'n_noise' THEN value::BIGINT::VARCHAR
        ELSE printf('%.4f', value)
    END AS cell_text
    FROM (SELECT DISTINCT study_id, representation, measure, min_samples FROM filled_cells)
    JOIN (SELECT DISTINCT study_id, representation, measure, eps FROM filled_cells)
        USING (study_id, representation, measure)
    LEFT JOIN filled_cells USING (study_id, representation, measure, min_samples, eps)
)
