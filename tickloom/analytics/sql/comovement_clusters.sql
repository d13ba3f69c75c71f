-- uses: plausible_returns
WITH RECURSIVE members AS (SELECT * FROM plausible_returns JOIN listed_symbols USING (symbol)),
links AS (
    SELECT a.symbol, b.symbol AS other
    FROM members AS a JOIN members AS b USING (sector, date) GROUP BY ALL
    HAVING count(*) >= 60 AND corr(a.daily_return, b.daily_return) BETWEEN 0.6 AND 2
        AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
), reached AS (
    SELECT symbol, symbol AS origin FROM listed_symbols
    UNION SELECT other, origin FROM reached JOIN links USING (symbol)
)
SELECT symbol, min(origin) AS cluster_symbol, count(*) AS cluster_size FROM reached GROUP BY symbol
