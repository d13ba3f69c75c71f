-- uses: bars
WITH contributions AS (
    SELECT a.symbol, ex_date, if(isfinite(split_ratio) AND split_ratio > 0, 1 / split_ratio, 1)
        * if(dividend > 0 AND dividend < close_price, 1 - dividend / close_price, 1) AS contribution
    FROM (SELECT DISTINCT * EXCLUDE (action_id) FROM corporate_actions) AS a
    ASOF JOIN bars AS eve ON a.symbol = eve.symbol AND ex_date > eve.date
    WHERE ex_date <= (SELECT max(date) FROM bars WHERE bars.symbol = a.symbol)
)
SELECT date, b.symbol, close_price, coalesce(product(contribution), 1) AS factor,
    close_price * factor AS adjusted_close
FROM bars AS b LEFT JOIN contributions AS c ON b.symbol = c.symbol AND ex_date > date
GROUP BY date, b.symbol, close_price
