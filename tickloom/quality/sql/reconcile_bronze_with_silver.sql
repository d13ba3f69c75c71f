WITH trades AS (
    SELECT DISTINCT timezone('UTC', timestamp)::DATE AS date, timestamp, symbol, exchange, price,
        volume, streamed
    FROM (SELECT *, true AS streamed FROM bronze_ticks
        UNION ALL BY NAME SELECT *, false AS streamed FROM silver_ticks)
    WHERE timestamp IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
        AND isfinite(price) AND price > 0 AND volume >= 0
), b AS (SELECT * FROM trades WHERE streamed), s AS (SELECT * FROM trades WHERE NOT streamed)
SELECT date, symbol, count(b.volume + s.volume) AS matched,
    count(*) - count(s.volume) AS bronze_only,
    count(*) - count(b.volume) AS silver_only,
    sum(coalesce(b.volume, 0) - coalesce(s.volume, 0))::BIGINT AS volume_gap
FROM b FULL JOIN s USING (date, timestamp, symbol, exchange, price, volume)
WHERE date IN (SELECT date FROM b INTERSECT SELECT date FROM s)
GROUP BY ALL
