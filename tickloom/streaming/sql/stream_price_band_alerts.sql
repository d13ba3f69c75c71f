-- uses: live_ticks
WITH closes AS (
    SELECT symbol, last(price ORDER BY timestamp, price) AS reference_price
    FROM silver_ticks WHERE timestamp IS NOT NULL AND isfinite(price) AND price > 0 GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN price * 100 > reference_price * (100 + band_percent) THEN 'up'
        WHEN price * 100 < reference_price * (100 - band_percent) THEN 'down' END AS direction
    FROM live_ticks JOIN (SELECT *, unnest([5, 10, 20]) AS band_percent FROM closes) USING (symbol)
)
SELECT date, symbol, direction, band_percent, message_id, price, reference_price
FROM judged WHERE direction IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY date, symbol, direction, band_percent ORDER BY publish_time, message_id)
