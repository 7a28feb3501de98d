-- The distance of any two points of a clustered representation, as far as the grid's widest eps.
distances AS (
    SELECT rep, p.row_id AS a, q.row_id AS b, list_distance(p.x, q.x) AS distance
    FROM points p JOIN points q USING (rep)
    WHERE rep IN (SELECT rep FROM settings) AND distance <= 1.5 + 1e-9
)
