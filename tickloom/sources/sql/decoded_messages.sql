-- Each message once, with its tick or the reason why it has none.
-- uses: message_texts, message_entries
WITH objects AS (
    SELECT message_id, map(list(field), list(content)) AS m,
        bool_or(field = 'volume' AND json_type = 'number') AS volume_is_number
    FROM message_entries GROUP BY ALL
), parsed AS (
    SELECT *,
        regexp_extract(m['timestamp'],
            '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?)'
            || '(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?)?$', ['d', 'clock', 'shift']) AS t,
        CASE WHEN regexp_full_match(m['price'], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(m['price'] AS DOUBLE) END AS price,
        CASE WHEN NOT map_contains(m, 'volume') THEN 0
            WHEN regexp_full_match(m['volume'], '[+-]?\d+') THEN TRY_CAST(m['volume'] AS BIGINT)
            WHEN volume_is_number THEN TRY_CAST(trunc(TRY_CAST(m['volume'] AS DOUBLE)) AS BIGINT)
        END AS volume
    FROM message_texts LEFT JOIN objects USING (message_id)
)
SELECT message_id, publish_time,
    CASE WHEN t.d >= '0001' THEN timezone('UTC',
        TRY_CAST(trim(t.d || ' ' || t.clock[:15]) AS TIMESTAMP)
        - coalesce(nullif(ltrim(t.shift, '+'), ''), '00:00')::INTERVAL) END AS timestamp,
    m['symbol'] AS symbol, price, volume, m['exchange'] AS exchange,
    m['data_source'] AS data_source,
    CASE WHEN payload IS NOT NULL AND text IS NULL THEN 'not_utf8'
        WHEN body IS NULL THEN 'not_json'
        WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
        WHEN m IS NULL OR NOT map_contains(m, 'symbol') THEN 'missing_symbol'
        WHEN NOT map_contains(m, 'price') THEN 'missing_price'
        WHEN price IS NULL OR NOT isfinite(price) THEN 'bad_price'
        WHEN volume IS NULL THEN 'bad_volume' END AS reason
FROM parsed
