-- uses: bars
WITH moves AS (
    SELECT *, close_price * total_volume AS turnover,
        lag(daily_return) OVER (PARTITION BY symbol ORDER BY date) AS previous_return
    FROM bars WHERE abs(daily_return) <= 0.25
)
SELECT date_trunc('month', date)::DATE AS month_start, symbol, count(*) AS days,
    avg(turnover) AS mean_turnover,
    avg(1e6 * abs(daily_return) / nullif(turnover, 0)) AS price_impact,
    2 * sqrt(nullif(greatest(-covar_samp(daily_return, previous_return), 0), 0)) AS implied_spread,
    count(*) FILTER (daily_return = 0) / count(*) AS still_share
FROM moves GROUP BY ALL
