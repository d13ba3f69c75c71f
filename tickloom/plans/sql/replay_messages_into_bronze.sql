-- uses: decoded_messages
SELECT min(message_id) AS message_id, timestamp, symbol, price, volume, exchange, data_source
FROM decoded_messages AS m
WHERE reason IS NULL
    AND publish_time >= (SELECT max(publish_time) - INTERVAL 604800 SECONDS FROM tick_messages)
    AND NOT EXISTS (
        SELECT 1 FROM bronze_ticks AS b
        WHERE (b.timestamp, b.symbol, b.price, b.volume, b.exchange, b.data_source)
            IS NOT DISTINCT FROM
            (m.timestamp, m.symbol, m.price, m.volume, m.exchange, m.data_source))
GROUP BY ALL
