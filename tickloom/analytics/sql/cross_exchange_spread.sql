-- uses: ticks
WITH nse AS (
    SELECT symbol, timestamp, max(price) AS price FROM ticks WHERE exchange = 'NSE' GROUP BY ALL
)
SELECT b.timestamp, b.symbol, b.price, b.volume,
    if(nse.timestamp >= b.timestamp - INTERVAL 300 SECONDS, nse.timestamp, NULL) AS nse_time,
    if(nse_time IS NULL, NULL, nse.price) AS nse_price,
    10000 * (b.price - nse_price) / nse_price AS spread_bps
FROM ticks AS b ASOF LEFT JOIN nse ON b.symbol = nse.symbol AND b.timestamp >= nse.timestamp
WHERE b.exchange = 'BSE'
