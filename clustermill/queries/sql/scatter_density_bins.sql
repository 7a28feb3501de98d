-- uses: points, assigned
SELECT run_id, label, bin_1, bin_2, count(*) AS n_points,
    count(*) / sum(count(*)) OVER (PARTITION BY run_id, bin_1, bin_2) AS share
FROM assigned JOIN (
    SELECT row_id, try_cast(floor(x[1] / 0.5) AS BIGINT) AS bin_1, try_cast(floor(x[2] / 0.5) AS BIGINT) AS bin_2
    FROM points
    WHERE rep = 'svd_2'
) USING (row_id)
WHERE bin_1 IS NOT NULL AND bin_2 IS NOT NULL
GROUP BY run_id, label, bin_1, bin_2
