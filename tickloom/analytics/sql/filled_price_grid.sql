-- uses: ticks
WITH marks AS (
    SELECT DISTINCT unnest(generate_series(open_time, close_time, INTERVAL 15 MINUTES)) AS mark_time
    FROM trading_days
    WHERE trade_date BETWEEN (SELECT min(date) FROM ticks) AND (SELECT max(date) FROM ticks)
), instants AS (SELECT symbol, timestamp AS tick_time, max(price) AS price FROM ticks GROUP BY ALL),
grid AS (
    SELECT symbol, mark_time FROM marks
    JOIN (SELECT symbol, min(timestamp) AS since FROM ticks GROUP BY ALL) ON mark_time >= since
)
SELECT grid.symbol, mark_time, price, tick_time
FROM grid ASOF JOIN instants ON grid.symbol = instants.symbol AND mark_time >= tick_time
