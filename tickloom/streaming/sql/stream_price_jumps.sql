-- uses: on_time_ticks
SELECT *, price / previous_price - 1 AS jump
FROM (
    SELECT message_id, symbol, timestamp, price, lag(price) OVER (
        PARTITION BY symbol, date ORDER BY timestamp, price, message_id) AS previous_price
    FROM on_time_ticks
)
WHERE price > 1.02 * previous_price OR price < 0.98 * previous_price
