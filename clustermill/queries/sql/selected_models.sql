-- uses: records
WITH ranked AS (
    SELECT *, representation = 'full_sparse' AS sparse,
        row_number() OVER (PARTITION BY study_id, sparse ORDER BY ari DESC, run_seq) = 1 AS best_of_kind,
        row_number() OVER (PARTITION BY study_id, algorithm ORDER BY ari DESC, run_seq) = 1 AS best_of_algorithm
    FROM records
    WHERE ari IS NOT NULL
)
SELECT run_seq, study_id, algorithm, representation, ari,
    best_of_kind AND sparse AS best_sparse, best_of_kind AND NOT sparse AS best_reduced, best_of_algorithm,
    concat_ws(' | ', algorithm || ' on ' || representation, printf('ARI=%.4f', ari),
        'clusters=' || n_clusters_found, 'noise=' || n_noise) AS title,
    trim(regexp_replace(algorithm || '_' || representation || '_ari', '[^A-Za-z0-9._-]+', '_', 'g'), '_') AS file_stem
FROM ranked
WHERE best_of_kind OR best_of_algorithm
