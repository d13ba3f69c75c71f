-- uses: ticks
WITH weighted AS (
    SELECT *, epoch_us(lead(timestamp) OVER (PARTITION BY date, symbol ORDER BY timestamp, price))
        - epoch_us(timestamp) AS weight
    FROM ticks
)
SELECT date, symbol, sum(price * volume) AS turnover, sum(volume)::BIGINT AS total_volume,
    turnover / nullif(total_volume, 0) AS vwap,
    coalesce(sum(price * weight) / nullif(sum(weight), 0), max(price)) AS twap
FROM weighted GROUP BY date, symbol
