-- uses: points, assigned, centroids
WITH means AS (
    SELECT run_id, rep, row_id,
        max((size * list_distance(x, centre) ** 2 + squares) / nullif(size - 1, 0)) FILTER (m.label = c.label) AS a,
        min(list_distance(x, centre) ** 2 + squares / size) FILTER (m.label <> c.label) AS b
    FROM members m JOIN centroids c USING (run_id, rep)
    GROUP BY ALL
)
SELECT run_id, rep, n_points,
    if(scoreable, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)), NULL) AS silhouette_sq
FROM shapes JOIN means USING (run_id, rep)
GROUP BY run_id, rep, n_points, scoreable
