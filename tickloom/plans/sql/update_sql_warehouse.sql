-- uses: stream_messages_to_bronze, vendor_ticks, ticks
WITH fresh AS (
    SELECT date, symbol, sum(volume) AS volume
    FROM (
        SELECT date, symbol, volume FROM ticks
        UNION ALL SELECT timestamp::DATE, symbol, volume FROM vendor_ticks
    )
    GROUP BY ALL
),
layers AS (
    SELECT 'bronze' AS layer, timestamp::DATE AS date, symbol, volume FROM bronze_ticks
    UNION ALL SELECT 'bronze', timestamp::DATE, symbol, volume FROM stream_messages_to_bronze
    UNION ALL SELECT 'silver', timestamp::DATE, symbol, volume FROM silver_ticks
    UNION ALL SELECT 'silver', timestamp::DATE, symbol, volume FROM vendor_ticks
    UNION ALL SELECT 'gold', * FROM fresh
    UNION ALL SELECT 'gold', date, symbol, total_volume
    FROM gold_bars ANTI JOIN fresh USING (date, symbol)
)
SELECT layer, date, count(*) AS row_count, count(DISTINCT symbol) AS symbols,
    TRY_CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume_sum
FROM layers GROUP BY ALL
