-- uses: assigned, class_agreement
SELECT run_id, label, y, n AS n_rows, n / in_cluster AS cluster_share, n / in_class AS class_share,
    row_number() OVER (PARTITION BY run_id, label ORDER BY n DESC, y) = 1 AS is_majority
FROM contingency
