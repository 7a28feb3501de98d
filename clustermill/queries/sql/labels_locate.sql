-- uses: records, assigned
SELECT run_seq, run_id,
    CASE WHEN run_id IS NULL THEN 'no_params' WHEN n IS NULL THEN 'no_labels' ELSE 'found' END AS status,
    coalesce(n, 0) AS n_labels
FROM records LEFT JOIN (SELECT run_id, count(*) AS n FROM assigned GROUP BY run_id) USING (run_id)
