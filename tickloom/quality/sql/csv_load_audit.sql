-- uses: judged_lines
SELECT file_name, count(*) AS line_count, count(*) FILTER (verdict = 'header') AS headers,
    count(*) FILTER (verdict = 'accepted') AS accepted,
    count(*) FILTER (verdict IN ('too_few_fields', 'bad_number')) AS unparsed,
    line_count - headers - accepted - unparsed AS invalid,
    min(timestamp) FILTER (verdict = 'accepted') AS first_time,
    max(timestamp) FILTER (verdict = 'accepted') AS last_time,
    (unparsed + invalid) / nullif(line_count - headers, 0) AS reject_rate
FROM judged_lines GROUP BY file_name
