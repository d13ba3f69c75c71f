-- Every vendor line with its parsed fields and its verdict.
WITH split AS (
    SELECT *, [regexp_replace(f, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
               FOR f IN string_split(line, ',')] AS fields
    FROM csv_lines
), parsed AS (
    SELECT file_name, line_no, line,
        regexp_extract(fields[1],
            '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?)'
            || '(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?)?$', ['d', 'clock', 'shift']) AS t,
        fields[2] AS symbol,
        CASE WHEN regexp_full_match(fields[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(fields[3] AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(fields[4], '[+-]?\d+')
            THEN TRY_CAST(fields[4] AS BIGINT) END AS volume,
        fields[5] AS exchange,
        fields[6] AS data_source
    FROM split
), timed AS (
    SELECT * EXCLUDE (t), CASE WHEN t.d >= '0001' THEN timezone('UTC',
        TRY_CAST(trim(t.d || ' ' || t.clock[:15]) AS TIMESTAMP)
        - coalesce(nullif(ltrim(t.shift, '+'), ''), '00:00')::INTERVAL) END AS timestamp
    FROM parsed
)
SELECT *, CASE
    WHEN starts_with(line, 'timestamp') THEN 'header'
    WHEN data_source IS NULL THEN 'too_few_fields'
    WHEN price IS NULL OR NOT isfinite(price) OR volume IS NULL THEN 'bad_number'
    WHEN symbol NOT IN (SELECT symbol FROM listed_symbols) THEN 'unknown_symbol'
    WHEN price <= 0 THEN 'bad_price'
    WHEN volume < 0 THEN 'bad_volume'
    WHEN exchange NOT IN ('NSE', 'BSE') THEN 'bad_exchange'
    WHEN timestamp IS NULL THEN 'bad_timestamp'
    ELSE 'accepted' END AS verdict
FROM timed
