-- uses: ticks
WITH slots AS (
    SELECT symbol, date, ((epoch_us(timestamp) - epoch_us(open_time)) // 900000000)::INT AS slot,
        sum(volume) AS volume
    FROM ticks JOIN trading_days ON date = trade_date AND timestamp BETWEEN open_time AND close_time
    GROUP BY ALL
), active AS (
    SELECT symbol, date, sum(volume) AS day_volume,
        count(*) OVER (PARTITION BY symbol) AS active_days
    FROM slots GROUP BY symbol, date HAVING sum(volume) > 0
), means AS (
    SELECT symbol, slot, active_days, sum(volume / day_volume) / active_days AS mean_share
    FROM slots JOIN active USING (symbol, date) GROUP BY symbol, slot, active_days
)
SELECT *, sum(mean_share) OVER (PARTITION BY symbol ORDER BY slot) AS cumulative_share FROM means
