-- uses: points
SELECT row_id, nearest[5] AS core_distance_5, nearest[10] AS core_distance_10
FROM (
    SELECT p.row_id, min(list_distance(p.x, q.x), 10) AS nearest
    FROM points p JOIN points q USING (rep)
    WHERE rep = 'svd_20'
    GROUP BY p.row_id
)
