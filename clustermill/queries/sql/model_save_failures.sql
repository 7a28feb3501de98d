-- uses: records
SELECT algorithm, coalesce(nullif(split_part(model_save_error, chr(10), 1), ''), 'unknown') AS reason,
    count(*) AS n_failures, count(DISTINCT study_id) AS n_studies, max(run_seq) AS last_run_seq,
    count(*) / any_value(n_records) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY algorithm) AS n_records FROM records)
WHERE NOT model_saved
GROUP BY ALL
