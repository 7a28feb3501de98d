-- uses: records, curves
WITH peaks AS (
    SELECT study_id, algorithm, representation,
        first(n_clusters ORDER BY value DESC, n_clusters) FILTER (metric = 'ari') AS k_by_ari,
        first(n_clusters ORDER BY value DESC, n_clusters) FILTER (metric = 'nmi') AS k_by_nmi,
        first(n_clusters ORDER BY value DESC, n_clusters) FILTER (metric = 'silhouette') AS k_by_silhouette
    FROM curves
    GROUP BY ALL
)
SELECT study_id, algorithm, representation, k_by_ari, k_by_nmi, k_by_silhouette, max(ari) AS best_ari,
    max(ari) - max(ari) FILTER (param_n_clusters = k_by_silhouette) AS ari_loss
FROM records LEFT JOIN peaks USING (study_id, algorithm, representation)
WHERE by_count
GROUP BY ALL
