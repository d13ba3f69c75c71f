-- Each message once, with `body` if its payload is strict JSON. DuckDB's parser also takes NaN,
-- infinity and trailing commas, so these are looked for outside the strings.
SELECT *, CASE WHEN json_valid(text) AND NOT regexp_matches(
        regexp_replace(text, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
    THEN text END AS body
FROM (SELECT DISTINCT *, try(decode(payload)) AS text FROM tick_messages)
