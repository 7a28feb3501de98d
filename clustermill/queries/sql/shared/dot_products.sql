-- The dot product of any two sparse points, and their squared lengths.
squared_lengths AS (
    SELECT 'full_sparse' AS rep, row_id, coalesce(sum(value * value), 0) AS squared
    FROM point_targets LEFT JOIN sparse_entries USING (row_id)
    GROUP BY row_id
),
dot_products AS (
    SELECT rep, p.row_id AS a, q.row_id AS b, p.squared AS squared_a, q.squared AS squared_b, coalesce(dot, 0) AS dot
    FROM squared_lengths p
    JOIN squared_lengths q USING (rep)
    LEFT JOIN (
        SELECT p.row_id AS a, q.row_id AS b, sum(p.value * q.value) AS dot
        FROM sparse_entries p JOIN sparse_entries q USING (col_id)
        GROUP BY ALL
    ) shared ON shared.a = p.row_id AND shared.b = q.row_id
)
