-- uses: silver_to_daily_summary
WITH fresh AS (SELECT * FROM silver_to_daily_summary WHERE date < '2025-03-01'),
placed AS (
    SELECT timestamp::DATE AS date, IF(date < '2025-03-01', 'archive', 'silver') AS place, volume
    FROM silver_ticks
    UNION ALL SELECT date, 'gold', total_volume FROM fresh
    UNION ALL SELECT date, 'gold', total_volume FROM gold_bars ANTI JOIN fresh USING (date)
)
SELECT date, count(*) FILTER (place = 'silver') AS silver_rows,
    count(*) FILTER (place = 'archive') AS archived_rows,
    count(*) FILTER (place = 'gold') AS gold_rows,
    coalesce(sum(volume) FILTER (place = 'archive'), 0)::BIGINT AS archived_volume,
    coalesce(sum(volume) FILTER (place = 'gold'), 0)::BIGINT AS gold_volume
FROM placed GROUP BY date
