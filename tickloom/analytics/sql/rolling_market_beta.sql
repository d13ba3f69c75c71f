-- uses: plausible_returns
SELECT date, symbol, market_return,
    if(min(market_return) OVER recent < max(market_return) OVER recent,
        regr_slope(daily_return, market_return) OVER recent, NULL) AS beta,
    avg(daily_return) OVER recent - beta * avg(market_return) OVER recent AS alpha
FROM (SELECT *, avg(daily_return) OVER (PARTITION BY date) AS market_return FROM plausible_returns)
WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS 59 PRECEDING)
QUALIFY n >= 60
