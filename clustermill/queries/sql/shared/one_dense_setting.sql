-- One DBSCAN run on a dense representation.
settings AS (SELECT 'svd_20' AS rep, 0.5::DOUBLE AS eps, 5 AS min_samples)
