-- uses: ticks
WITH numbered AS (
    SELECT *, (sum(volume) OVER (PARTITION BY symbol ORDER BY timestamp, price, volume
        ROWS UNBOUNDED PRECEDING) - volume)::BIGINT // 50000 AS bar_no
    FROM ticks
)
SELECT symbol, bar_no, min(timestamp) AS start_time, max(timestamp) AS end_time,
    count(*) AS tick_count, first(price ORDER BY timestamp, price) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY timestamp, price) AS close_price, sum(volume)::BIGINT AS total_volume
FROM numbered GROUP BY ALL
