-- The silver rows that bars and statistics are made of.
SELECT *, timezone('UTC', timestamp)::DATE AS date
FROM silver_ticks
WHERE timestamp IS NOT NULL AND symbol IS NOT NULL AND isfinite(price) AND price > 0 AND volume >= 0
