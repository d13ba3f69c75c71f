WITH prints AS (
    SELECT DISTINCT symbol, timestamp, price FROM bronze_ticks
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(price) AND price > 0
), surrounded AS (
    SELECT *, list_sort(list(price) OVER (
        PARTITION BY symbol, timezone('UTC', timestamp)::DATE ORDER BY timestamp, price
        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)) AS near
    FROM prints
)
SELECT symbol, timestamp, price,
    (near[(len(near) + 1) // 2] + near[len(near) // 2 + 1]) / 2 AS median_price,
    price / median_price - 1 AS deviation
FROM surrounded
WHERE len(near) >= 4 AND (price > 1.05 * median_price OR price < 0.95 * median_price)
