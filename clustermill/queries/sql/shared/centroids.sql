-- The points of every dense run, each run's shape, and each cluster's centroid and spread.
members AS (SELECT * FROM assigned JOIN points USING (rep, row_id)),
shapes AS (
    SELECT run_id, rep, count(*) AS n_points, count(DISTINCT label)::INTEGER AS n_groups,
        count(DISTINCT nullif(label, -1)) >= 2 AND n_groups < n_points AS scoreable
    FROM members
    GROUP BY run_id, rep
),
coordinates AS (
    SELECT run_id, rep, label, axis, count(*) AS size, avg(value) AS mean
    FROM (SELECT run_id, rep, label, generate_subscripts(x, 1) AS axis, unnest(x) AS value FROM members)
    GROUP BY ALL
),
centroids AS (
    SELECT run_id, rep, label, any_value(centre) AS centre, count(*) AS size,
        avg(list_distance(x, centre)) AS mean_distance, sum(list_distance(x, centre) ** 2) AS squares
    FROM members
    JOIN (SELECT run_id, rep, label, list(mean ORDER BY axis) AS centre FROM coordinates GROUP BY ALL)
        USING (run_id, rep, label)
    GROUP BY ALL
)
