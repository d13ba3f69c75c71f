-- uses: decoded_messages
SELECT *, timezone('UTC', timestamp)::DATE AS date,
    (epoch_us(publish_time) - epoch_us(timestamp)) / 1e6 AS delay_seconds
FROM decoded_messages
WHERE reason IS NULL AND timestamp IS NOT NULL AND symbol IS NOT NULL AND price > 0 AND volume >= 0
