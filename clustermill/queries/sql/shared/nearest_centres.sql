-- Each point's nearest centre in every saved model of its representation.
nearest_centres AS (
    SELECT rep, n_clusters, row_id, label, list_distance(x, centre) AS distance
    FROM points JOIN saved_centres USING (rep)
    QUALIFY row_number() OVER (PARTITION BY rep, n_clusters, row_id ORDER BY distance, label) = 1
)
