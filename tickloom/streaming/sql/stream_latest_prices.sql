-- uses: live_ticks
SELECT symbol, exchange, timestamp, price, volume, message_id
FROM live_ticks WHERE delay_seconds >= -600
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, exchange ORDER BY timestamp DESC, price DESC, message_id DESC)
