-- uses: assigned
SELECT run_id, sum(n)::BIGINT AS n_rows, count(nullif(label, -1))::INTEGER AS n_clusters_found,
    sum(if(label = -1, n, 0))::BIGINT AS n_noise,
    max(n) FILTER (label <> -1) AS largest_cluster, min(n) FILTER (label <> -1) AS smallest_cluster,
    n_clusters_found >= 2 AND count(*) < n_rows AS scoreable
FROM (SELECT run_id, label, count(*) AS n FROM assigned GROUP BY ALL)
GROUP BY run_id
