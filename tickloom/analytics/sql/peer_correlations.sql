-- uses: plausible_returns
WITH peers AS (SELECT * FROM plausible_returns JOIN listed_symbols USING (symbol))
SELECT peer_group_id, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_days,
    if(min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return),
        corr(a.daily_return, b.daily_return), NULL) AS correlation
FROM peers AS a JOIN peers AS b USING (peer_group_id, date)
WHERE a.symbol < b.symbol GROUP BY ALL HAVING count(*) >= 60
