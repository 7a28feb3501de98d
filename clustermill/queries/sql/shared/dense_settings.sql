-- The 30 DBSCAN runs of the grid on dense representations.
settings AS (
    SELECT *, unnest([5, 10]) AS min_samples FROM (
        SELECT *, unnest([0.3, 0.5, 0.7, 1.0, 1.5])::DOUBLE AS eps
        FROM (SELECT unnest(['svd_100', 'svd_50', 'svd_20']) AS rep)
    )
)
