-- uses: points, assigned, centroids
SELECT *, avg(worst_ratio) OVER (PARTITION BY run_id, rep) AS davies_bouldin
FROM (
    SELECT run_id, rep, a.label, a.size AS n_points, a.mean_distance AS scatter,
        max(coalesce((a.mean_distance + b.mean_distance) / nullif(list_distance(a.centre, b.centre), 0), 0))
            AS worst_ratio
    FROM centroids a JOIN centroids b USING (run_id, rep) JOIN shapes USING (run_id, rep)
    WHERE scoreable AND a.label <> b.label
    GROUP BY ALL
)
