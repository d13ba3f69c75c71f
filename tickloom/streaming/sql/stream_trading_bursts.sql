-- uses: on_time_ticks
WITH gaps AS (
    SELECT *, epoch_us(timestamp)
        - epoch_us(lag(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp)) AS gap
    FROM on_time_ticks
), numbered AS (
    SELECT *, count(*) FILTER (gap > 60e6) OVER (PARTITION BY symbol ORDER BY timestamp) AS burst
    FROM gaps
)
SELECT symbol, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS tick_count,
    sum(volume)::BIGINT AS total_volume, max(price) AS high_price, min(price) AS low_price
FROM numbered GROUP BY symbol, burst
