-- The runs that are best by ARI over all studies, and the plotted points with their labels in those runs.
plotted_runs AS (
    SELECT DISTINCT run_id, algorithm, representation FROM records
    WHERE ari IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY representation = 'full_sparse' ORDER BY ari DESC, run_seq) = 1
        OR row_number() OVER (PARTITION BY algorithm ORDER BY ari DESC, run_seq) = 1
),
cluster_plots AS (
    SELECT run_id, points.rep, row_id, label, if(label = -1, 'noise (-1)', label::VARCHAR) AS legend,
        x[1] AS c1, x[2] AS c2, x[3] AS c3
    FROM assigned SEMI JOIN plotted_runs USING (run_id) JOIN points USING (row_id)
    WHERE points.rep IN ('svd_2', 'svd_3')
)
