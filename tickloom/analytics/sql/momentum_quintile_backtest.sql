-- uses: adjusted_close_history
WITH closes AS (
    SELECT symbol, date_trunc('month', date)::DATE AS month, arg_max(adjusted_close, date) AS close
    FROM adjusted_close_history GROUP BY ALL
),
members AS (
    SELECT formed.symbol, (formed.month + INTERVAL 1 MONTH)::DATE AS month_start,
        round(formed.close / past.close, 9) AS momentum,
        coalesce(held.close / formed.close - 1, 0) AS earned
    FROM closes AS formed
    JOIN closes AS past
        ON past.symbol = formed.symbol AND past.month = formed.month - INTERVAL 6 MONTH
    LEFT JOIN closes AS held
        ON held.symbol = formed.symbol AND held.month = formed.month + INTERVAL 1 MONTH
),
ranked AS (
    SELECT *, 1 + 5 * (row_number() OVER (PARTITION BY month_start ORDER BY momentum, symbol) - 1)
        // count(*) OVER (PARTITION BY month_start) AS quintile
    FROM members WHERE month_start IN (SELECT month FROM closes)
)
SELECT *, product(1 + mean_return) OVER (PARTITION BY quintile ORDER BY month_start) AS growth
FROM (
    SELECT month_start, quintile::INT AS quintile, count(*) AS members, avg(earned) AS mean_return
    FROM ranked GROUP BY ALL
)
