-- uses: ticks
SELECT symbol, timestamp, (sum(count(*)) OVER recent)::BIGINT AS tick_count,
    (sum(sum(volume)) OVER recent)::BIGINT AS total_volume,
    max(max(price)) OVER recent AS high_price,
    min(min(price)) OVER recent AS low_price,
    sum(sum(price * volume)) OVER recent / nullif(total_volume, 0) AS vwap
FROM ticks GROUP BY symbol, timestamp
WINDOW recent AS (PARTITION BY symbol ORDER BY epoch_us(timestamp) RANGE 300000000 PRECEDING)
