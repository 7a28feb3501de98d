-- Every LIBSVM line with a token, its status, and for stored lines their position, class and entries.
WITH lines AS (
    SELECT file_id, unnest(range(1, len(parts) + 1)) AS line_no, unnest(parts) AS line
    FROM (SELECT file_id, string_split(body, chr(10)) AS parts FROM libsvm_files)
),
split AS (
    SELECT file_id, line_no, regexp_extract_all(split_part(line, '#', 1), '[^ \t\n\x0B\f\r]+') AS tokens,
        [TRY_CAST(split_part(pair, ':', 1) AS INTEGER)::BIGINT - 1 FOR pair IN tokens[2:]] AS col_ids,
        '[-+]?[0-9]{1,20}(\.[0-9]+)?([eE][-+]?[0-9]{1,2})?' AS number
    FROM lines
),
judged AS (
    SELECT *, CASE
        WHEN NOT regexp_full_match(tokens[1], number) THEN 'bad_label'
        WHEN len([1 FOR pair IN tokens[2:] IF NOT regexp_full_match(pair, '[0-9]{1,9}:' || number)]) > 0
            OR list_contains(col_ids, -1) THEN 'bad_pair'
        WHEN len([1 FOR i IN range(1, len(col_ids)) IF col_ids[i] >= col_ids[i + 1]]) > 0 THEN 'bad_order'
        ELSE 'stored' END AS status
    FROM split
    WHERE len(tokens) > 0
)
SELECT file_id, line_no, status,
    if(status = 'stored', row_number() OVER (PARTITION BY status ORDER BY file_id, line_no) - 1, NULL) AS row_id,
    if(status = 'stored', ltrim(tokens[1], '+'), NULL) AS y,
    if(status = 'stored', col_ids, NULL) AS col_ids,
    if(status = 'stored', [TRY_CAST(split_part(pair, ':', 2) AS DOUBLE) FOR pair IN tokens[2:]], NULL) AS vals
FROM judged
