-- uses: bars
WITH means AS (
    SELECT date, symbol,
        if(n >= 20, avg(close_price) OVER (history ROWS 19 PRECEDING), NULL) AS sma_20,
        if(n >= 50, avg(close_price) OVER (history ROWS 49 PRECEDING), NULL) AS sma_50,
        stddev_pop(close_price) OVER (history ROWS 19 PRECEDING) AS spread,
        (sma_20 > sma_50 * (1 + 1e-9))::INT AS above
    FROM bars WINDOW history AS (PARTITION BY symbol ORDER BY date)
)
SELECT date, symbol, sma_20, sma_50, sma_20 + 2 * spread AS upper_band,
    sma_20 - 2 * spread AS lower_band,
    CASE above - lag(above) OVER (PARTITION BY symbol ORDER BY date)
        WHEN 1 THEN 'cross_up' WHEN -1 THEN 'cross_down' END AS signal
FROM means
