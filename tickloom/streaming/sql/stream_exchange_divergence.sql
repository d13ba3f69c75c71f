-- uses: on_time_ticks
WITH closes AS (
    SELECT symbol, minute_start, exchange, last(price ORDER BY timestamp, price) AS price
    FROM on_time_ticks GROUP BY ALL
)
SELECT symbol, minute_start, nse.price AS nse_price, bse.price AS bse_price,
    10000 * (bse.price - nse.price) / nse.price AS spread_bps
FROM closes AS nse JOIN closes AS bse USING (symbol, minute_start)
WHERE nse.exchange = 'NSE' AND bse.exchange = 'BSE'
