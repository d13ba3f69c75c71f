WITH instants AS (
    SELECT DISTINCT trade_date AS date, data_source,
        unnest([timestamp, open_time, close_time]) AS gap_start
    FROM bronze_ticks JOIN trading_days ON trade_date = timezone('UTC', timestamp)::DATE
    WHERE data_source IS NOT NULL AND timestamp BETWEEN open_time AND close_time
)
SELECT *, lead(gap_start) OVER (PARTITION BY date, data_source ORDER BY gap_start) AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM instants QUALIFY gap_seconds > 300
