-- uses: bars
SELECT date, symbol, close_price, daily_return, open_price / previous_close - 1 AS overnight_return,
    close_price / lag(close_price, 20) OVER history - 1 AS return_20,
    if(n > 20, stddev_samp(daily_return) OVER (history ROWS 19 PRECEDING) * sqrt(252), NULL)
        AS volatility_20
FROM bars WINDOW history AS (PARTITION BY symbol ORDER BY date)
