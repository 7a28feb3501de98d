-- Each feed line once with its first problem, the valid ones as sparse rows, and each row's latest valid line.
tokens AS (
    SELECT line_id, row_id, sent_at, regexp_extract_all(coalesce(line, ''), '[^ \t\n\v\f\r]+') AS token
    FROM (SELECT DISTINCT * FROM feed_lines)
),
lines AS (
    SELECT line_id, row_id, sent_at, nullif(token[1], '?') AS y,
        [try_cast(split_part(pair, ':', 1) AS BIGINT) FOR pair IN token[2:]] AS col_ids,
        [try_cast(split_part(pair, ':', 2) AS DOUBLE) FOR pair IN token[2:]] AS vals,
        [regexp_full_match(pair, '[0-9]{1,9}:-?[0-9]{1,20}(\.[0-9]+)?([eE][-+]?[0-9]{1,2})?')
            FOR pair IN token[2:]] AS matches,
        token
    FROM tokens
),
checked_lines AS (
    SELECT *, CASE
        WHEN len(token) = 0 THEN 'empty'
        WHEN contains(token[1], ':') THEN 'bad_class'
        WHEN list_contains(matches, false) THEN 'bad_pair'
        WHEN list_contains([col_ids[i] >= col_ids[i + 1] FOR i IN range(1, len(col_ids))], true) THEN 'bad_order'
    END AS problem
    FROM lines
),
valid_lines AS (SELECT line_id, row_id, sent_at, y, col_ids, vals FROM checked_lines WHERE problem IS NULL),
current_lines AS (
    SELECT *, len(vals) AS n_entries, coalesce(list_sum([abs(v) FOR v IN vals]), 0) AS abs_sum
    FROM valid_lines
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at DESC, line_id DESC) = 1
)
