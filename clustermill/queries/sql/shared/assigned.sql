-- Each stored label once.
assigned AS (SELECT DISTINCT run_id, rep, row_id, label FROM run_labels)
