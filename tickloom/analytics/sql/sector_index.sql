-- uses: plausible_returns
SELECT sector, date, count(*) AS members, avg(daily_return) AS mean_return,
    1000 * product(1 + avg(daily_return)) OVER (PARTITION BY sector ORDER BY date) AS index_level
FROM plausible_returns JOIN listed_symbols USING (symbol)
WHERE sector IS NOT NULL GROUP BY sector, date
