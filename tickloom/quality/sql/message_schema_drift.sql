-- uses: message_entries
SELECT timezone('UTC', publish_time)::DATE AS publish_date, field, json_type, count(*) AS messages,
    min(publish_time) AS first_seen,
    field || ' ' || json_type IN ('timestamp string', 'symbol string', 'price number',
        'volume number', 'exchange string', 'data_source string') AS expected
FROM message_entries GROUP BY ALL
