-- ARI, NMI and mutual information of each run that has rows with a known class.
contingency AS (
    SELECT run_id, label, y, count(*) AS n,
        sum(count(*)) OVER (PARTITION BY run_id, label)::DOUBLE AS in_cluster,
        sum(count(*)) OVER (PARTITION BY run_id, y)::DOUBLE AS in_class,
        sum(count(*)) OVER (PARTITION BY run_id)::DOUBLE AS in_run
    FROM assigned JOIN point_targets USING (row_id)
    WHERE y IS NOT NULL
    GROUP BY run_id, label, y
),
pair_counts AS (
    SELECT run_id, sum(n)::BIGINT AS n_rows, sum(n * (n - 1))::DOUBLE AS both_pairs,
        sum(n * (in_cluster - 1)) AS cluster_pairs, sum(n * (in_class - 1)) AS class_pairs,
        cluster_pairs * class_pairs / sum(n * (in_run - 1)) AS expected,
        sum(n / in_run * ln(n * in_run / (in_cluster * in_class))) AS mutual_information,
        -sum(n / in_run * (ln(in_cluster / in_run) + ln(in_class / in_run))) / 2 AS mean_entropy,
        bool_and(n = in_cluster AND n = in_class) AS identical
    FROM contingency
    GROUP BY run_id
),
class_agreement AS (
    SELECT run_id, n_rows, mutual_information,
        if(identical, 1, (both_pairs - expected) / ((cluster_pairs + class_pairs) / 2 - expected)) AS ari,
        if(identical, 1, mutual_information / mean_entropy) AS nmi
    FROM pair_counts
)
