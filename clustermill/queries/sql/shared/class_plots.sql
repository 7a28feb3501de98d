-- The plotted points with their known class.
class_plots AS (
    SELECT rep, row_id, y, x[1] AS c1, x[2] AS c2, x[3] AS c3, count(*) OVER (PARTITION BY rep, y) AS n_in_class
    FROM points JOIN point_targets USING (row_id)
    WHERE rep IN ('svd_2', 'svd_3')
)
