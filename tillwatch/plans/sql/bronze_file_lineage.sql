SELECT file_name,
       sum(strlen(json_text) + 1)::BIGINT AS source_file_size,
       count(*) FILTER (NOT regexp_full_match(json_text, '[\s\pZ]*')) AS n_rows
FROM feed_lines
GROUP BY file_name
HAVING n_rows > 0
