-- uses: plausible_returns
WITH tails AS (
    SELECT *, list_sort(list(daily_return) OVER (PARTITION BY symbol ORDER BY date
        ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING))[:5] AS worst
    FROM plausible_returns
)
SELECT date, symbol, daily_return, -worst[5] AS value_at_risk,
    -list_avg(worst) AS expected_shortfall, daily_return < worst[5] AS breach
FROM tails WHERE n > 100
