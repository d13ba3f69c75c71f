-- uses: valid_messages
SELECT message_id, timestamp, symbol, price, volume, exchange, data_source, now() AS processed_at
FROM valid_messages
