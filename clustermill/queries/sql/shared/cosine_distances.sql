-- The cosine distance of any two sparse points.
distances AS (
    SELECT rep, a, b,
        CASE WHEN a = b THEN 0 WHEN dot = 0 THEN 1 ELSE 1 - dot / sqrt(squared_a * squared_b) END AS distance
    FROM dot_products
)
