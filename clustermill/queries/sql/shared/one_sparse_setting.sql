-- One DBSCAN run on the sparse representation.
settings AS (SELECT 'full_sparse' AS rep, 0.5::DOUBLE AS eps, 5 AS min_samples)
