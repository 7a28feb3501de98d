-- uses: points
SELECT rep, row_id, CASE
        WHEN rep NOT IN ('svd_100', 'svd_50', 'svd_20', 'svd_3', 'svd_2') THEN 'bad_rep'
        WHEN x IS NULL THEN 'no_vector'
        WHEN len(x) <> r THEN 'wrong_length'
        WHEN NOT well_formed THEN 'not_finite'
        ELSE 'stored'
    END AS status,
    n_copies, if(status = 'stored', sqrt(list_sum([v * v FOR v IN x])), NULL) AS norm
FROM vectors
