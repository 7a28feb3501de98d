-- uses: records, bars
SELECT algorithm, r.representation, count(*) AS n_studies, count(*) FILTER (r.value > s.value) AS n_wins,
    avg(r.value - s.value) AS mean_ari_gain,
    sum(s.runtime_sec) FILTER (r.runtime_sec IS NOT NULL)
        / nullif(sum(r.runtime_sec) FILTER (s.runtime_sec IS NOT NULL), 0) AS speedup
FROM best_per_model r JOIN best_per_model s USING (study_id, metric, algorithm)
WHERE metric = 'ari' AND r.representation <> 'full_sparse' AND s.representation = 'full_sparse'
GROUP BY ALL
