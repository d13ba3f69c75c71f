-- uses: vendor_ticks
WITH incoming AS (
    SELECT DISTINCT * EXCLUDE (file_name), now() AS processed_at FROM vendor_ticks
    QUALIFY file_name = max(file_name) OVER (PARTITION BY timestamp, symbol, exchange, data_source)
)
SELECT *, 'kept' AS change
FROM silver_ticks ANTI JOIN incoming USING (timestamp, symbol, exchange, data_source)
UNION ALL SELECT *, 'replaced'
FROM incoming SEMI JOIN silver_ticks USING (timestamp, symbol, exchange, data_source)
UNION ALL SELECT *, 'inserted'
FROM incoming ANTI JOIN silver_ticks USING (timestamp, symbol, exchange, data_source)
