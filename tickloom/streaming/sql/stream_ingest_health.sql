-- uses: decoded_messages
SELECT *, dropped * 10 > messages AS alert
FROM (
    SELECT to_timestamp(floor(epoch(publish_time) / 300) * 300) AS window_start,
        count(*) AS deliveries, count(DISTINCT message_id) AS messages,
        count(DISTINCT message_id) FILTER (reason IS NOT NULL) AS dropped,
        count(DISTINCT message_id)
            FILTER (reason IS NULL AND timestamp < publish_time - INTERVAL 10 MINUTES) AS late,
        count(DISTINCT message_id)
            FILTER (reason IS NULL AND timestamp > publish_time + INTERVAL 10 MINUTES) AS early
    FROM tick_messages JOIN decoded_messages USING (message_id, publish_time) GROUP BY ALL
)
