SELECT DISTINCT *,
    count(*) OVER (PARTITION BY timestamp, symbol, exchange, data_source, price, volume) AS copies
FROM silver_ticks
QUALIFY processed_at IS NOT DISTINCT FROM
    max(processed_at) OVER (PARTITION BY timestamp, symbol, exchange, data_source)
