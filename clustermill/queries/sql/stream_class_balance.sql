-- uses: lines
SELECT day, y, count(*) AS n_lines, sum(n)::BIGINT AS n_entries, count(*) FILTER (n = 0) AS n_empty,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM (SELECT sent_at::DATE AS day, y, len(vals) AS n FROM valid_lines)
GROUP BY day, y
