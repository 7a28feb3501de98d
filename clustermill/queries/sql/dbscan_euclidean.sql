-- uses: points, one_dense_setting, euclidean_distances, density_labels
SELECT row_id, label, is_core, n_neighbours FROM density_labels
