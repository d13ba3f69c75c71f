-- uses: bars
WITH notices AS (
    SELECT a.symbol, n, if(isfinite(split_ratio) AND split_ratio > 0, 1 / split_ratio, 1) AS split,
        if(dividend > 0 AND dividend < previous_close, 1 - dividend / previous_close, 1) AS payout
    FROM (SELECT DISTINCT * EXCLUDE (action_id) FROM corporate_actions) AS a
    ASOF JOIN bars AS b ON a.symbol = b.symbol AND ex_date <= date
    WHERE n > 1
), factors AS (
    SELECT symbol, n, product(split) AS split, product(payout) AS payout
    FROM notices GROUP BY symbol, n
), happenings AS (
    SELECT symbol, n, 'split' AS kind FROM factors WHERE split != 1
    UNION ALL SELECT symbol, n, 'dividend' FROM factors WHERE payout != 1
), adjusted AS (
    SELECT symbol, n, date,
        close_price / (previous_close * coalesce(split, 1) * coalesce(payout, 1)) - 1 AS change
    FROM bars LEFT JOIN factors USING (symbol, n)
), excess AS (
    SELECT *, change - avg(change) OVER (PARTITION BY date) AS abnormal
    FROM adjusted WHERE abs(change) <= 0.25
), means AS (
    SELECT kind, (e.n - h.n)::INT AS bars_after, count(*) AS events,
        avg(abnormal) AS mean_abnormal_return,
        stddev_samp(abnormal) / sqrt(count(*)) AS standard_error
    FROM happenings AS h JOIN excess AS e ON h.symbol = e.symbol AND abs(e.n - h.n) <= 5
    GROUP BY kind, bars_after
)
SELECT *, sum(mean_abnormal_return) OVER (PARTITION BY kind ORDER BY bars_after)
    AS cumulative_abnormal_return
FROM means
