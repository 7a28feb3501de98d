-- uses: records, bars
SELECT study_id, algorithm, representation, n_runs, run_seq AS best_run_seq, value AS best_ari, runtime_sec
FROM (SELECT study_id, algorithm, representation, count(*) AS n_runs FROM records GROUP BY ALL)
LEFT JOIN (SELECT * FROM best_per_model WHERE metric = 'ari') USING (study_id, algorithm, representation)
