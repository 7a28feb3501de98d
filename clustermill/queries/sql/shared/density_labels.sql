-- DBSCAN for each row of settings, from the table of distances.
neighbours AS (
    SELECT (rep, eps, min_samples)::VARCHAR AS run, rep, eps, min_samples, a, b
    FROM settings JOIN distances USING (rep)
    WHERE distance <= eps + 1e-9
),
density AS (
    SELECT run, rep, eps, min_samples, a, count(*) AS n_neighbours, count(*) >= min_samples AS is_core
    FROM neighbours
    GROUP BY run, rep, eps, min_samples, a
),
from_core AS (SELECT run, a, b FROM neighbours JOIN density USING (run, a) WHERE is_core),
reached(run, root, a) AS (
    SELECT run, a, a FROM density WHERE is_core
    UNION
    SELECT run, root, b FROM reached JOIN from_core USING (run, a) WHERE root <= a
),
density_labels AS (
    SELECT rep, eps, min_samples, a AS row_id, is_core, n_neighbours,
        if(root IS NULL, -1, dense_rank() OVER (PARTITION BY run ORDER BY root NULLS LAST) - 1)::INTEGER AS label
    FROM density LEFT JOIN (SELECT run, a, min(root) AS root FROM reached GROUP BY ALL) USING (run, a)
)
