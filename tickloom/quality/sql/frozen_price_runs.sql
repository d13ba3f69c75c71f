WITH prints AS (
    SELECT DISTINCT symbol, exchange, timezone('UTC', timestamp)::DATE AS date, timestamp, price
    FROM bronze_ticks
    WHERE symbol IS NOT NULL AND exchange IS NOT NULL AND timestamp IS NOT NULL
        AND isfinite(price) AND price > 0
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, exchange, date ORDER BY timestamp, price)
        - row_number() OVER (PARTITION BY symbol, exchange, date, price ORDER BY timestamp) AS run
    FROM prints
)
SELECT symbol, exchange, min(timestamp) AS run_start, max(timestamp) AS run_end, price,
    count(*) AS prints
FROM numbered GROUP BY symbol, exchange, date, price, run
HAVING count(*) >= 5 AND run_end >= run_start + INTERVAL 60 SECONDS
