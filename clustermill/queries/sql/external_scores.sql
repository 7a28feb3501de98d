-- uses: assigned, class_agreement
SELECT run_id, coalesce(n_rows, 0) AS n_rows, ari, nmi, mutual_information
FROM (SELECT DISTINCT run_id FROM assigned) LEFT JOIN class_agreement USING (run_id)
