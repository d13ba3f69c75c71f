-- uses: ticks
WITH closes AS (
    SELECT date, symbol, floor(epoch(timestamp) / 300) AS period,
        last(price ORDER BY timestamp, price) AS price
    FROM ticks GROUP BY ALL
), moves AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY date, symbol ORDER BY period)) AS move
    FROM closes
)
SELECT date, symbol, count(*) AS changes, sqrt(sum(move * move)) AS volatility,
    max(abs(move)) AS largest_move
FROM moves WHERE move IS NOT NULL GROUP BY ALL
