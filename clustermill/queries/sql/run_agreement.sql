-- uses: assigned
WITH cells AS (
    SELECT rep, a.run_id AS run_a, b.run_id AS run_b, count(*) AS n,
        sum(count(*)) OVER (PARTITION BY rep, a.run_id, b.run_id, a.label)::DOUBLE AS in_a,
        sum(count(*)) OVER (PARTITION BY rep, a.run_id, b.run_id, b.label)::DOUBLE AS in_b
    FROM assigned a JOIN assigned b USING (rep, row_id)
    WHERE a.run_id < b.run_id
    GROUP BY rep, a.run_id, b.run_id, a.label, b.label
),
pairs AS (
    SELECT rep, run_a, run_b, sum(n)::BIGINT AS n_rows, bool_and(n = in_a AND n = in_b) AS identical,
        sum(n * (n - 1))::DOUBLE AS ab, sum(n * (in_a - 1)) AS a, sum(n * (in_b - 1)) AS b,
        a * b / (n_rows * (n_rows - 1)) AS expected
    FROM cells
    GROUP BY rep, run_a, run_b
)
SELECT rep, run_a, run_b, n_rows, if(identical, 1, (ab - expected) / ((a + b) / 2 - expected)) AS ari FROM pairs
