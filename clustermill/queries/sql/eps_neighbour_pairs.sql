-- uses: points
WITH sites AS (SELECT x, min(row_id) AS name, count(*) AS n FROM points WHERE rep = 'svd_50' GROUP BY x)
SELECT a.name AS row_a, b.name AS row_b, list_distance(a.x, b.x) AS distance, a.n * b.n AS n_pairs
FROM sites a JOIN sites b ON a.name < b.name
WHERE distance <= 0.3 + 1e-9
