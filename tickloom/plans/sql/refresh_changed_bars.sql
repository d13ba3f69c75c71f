-- uses: ticks, silver_to_daily_summary
WITH changes AS (
    SELECT date, symbol, CASE count(*) FILTER (processed_at >= TIMESTAMPTZ '2025-03-12 00:00:00Z')
        WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS change
    FROM ticks GROUP BY date, symbol
)
SELECT * FROM silver_to_daily_summary JOIN changes USING (date, symbol)
