-- uses: silver_to_daily_summary
WITH stored AS (
    SELECT date, symbol, count(*) AS copies, max(total_volume) AS stored_volume,
        list((open_price, high_price, low_price, close_price, total_volume)) AS versions
    FROM gold_bars SEMI JOIN silver_to_daily_summary USING (date) GROUP BY ALL
)
SELECT date, symbol, coalesce(copies, 0) AS stored_rows, stored_volume,
    total_volume AS silver_volume,
    CASE WHEN copies IS NULL THEN 'missing'
        WHEN total_volume IS NULL THEN 'orphaned'
        WHEN NOT list_contains(
            versions, (open_price, high_price, low_price, close_price, total_volume))
            THEN 'outdated'
        WHEN copies > 1 THEN 'duplicated' END AS finding
FROM silver_to_daily_summary FULL JOIN stored USING (date, symbol)
WHERE finding IS NOT NULL
