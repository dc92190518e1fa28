WITH contents AS (
    SELECT file_path, arg_min(line, line_no) AS header, count(*) - 1 AS records FROM {{landed_lines}}
    WHERE NOT (feed = 'addresses' AND starts_with(line, '#'))
    GROUP BY 1
)
SELECT split_part(file_path, '/', 1) AS feed, header, count(*) AS file_count,
       coalesce(sum(records), 0)::BIGINT AS record_count, min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM landing_files LEFT JOIN contents USING (file_path)
WHERE feed IN ('addresses', 'branches', 'daily', 'emp', 'regional', 'staff')
GROUP BY 1, 2
