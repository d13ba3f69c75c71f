-- uses: bars
SELECT date, symbol, daily_return, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n
FROM bars WHERE abs(daily_return) <= 0.25
