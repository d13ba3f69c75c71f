-- uses: silver_to_daily_summary
WITH fresh AS (
    SELECT * FROM silver_to_daily_summary WHERE date BETWEEN '2025-02-17' AND '2025-02-28'
)
SELECT *, true AS rebuilt FROM fresh
UNION ALL SELECT *, false FROM gold_bars ANTI JOIN fresh USING (date)
