-- uses: records, heatmaps
SELECT study_id, representation, measure, min_samples,
    max(value) FILTER (eps = 0.3) AS eps_0_3, max(value) FILTER (eps = 0.5) AS eps_0_5,
    max(value) FILTER (eps = 0.7) AS eps_0_7, max(value) FILTER (eps = 1.0) AS eps_1_0,
    max(value) FILTER (eps = 1.5) AS eps_1_5
FROM filled_cells
WHERE eps IN (0.3, 0.5, 0.7, 1.0, 1.5)
GROUP BY ALL
