-- uses: sparse_entries, dot_products, one_sparse_setting, cosine_distances, density_labels
SELECT row_id, label, is_core FROM density_labels
