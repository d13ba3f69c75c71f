SELECT timestamp, symbol, price, volume, exchange, min(data_source) AS data_source,
    now() AS processed_at
FROM bronze_ticks ANTI JOIN silver_ticks USING (timestamp, symbol, price, volume, exchange)
WHERE timestamp IS NOT NULL AND data_source IS NOT NULL AND isfinite(price) AND price > 0
    AND volume >= 0 AND exchange IN ('NSE', 'BSE') AND symbol IN (SELECT symbol FROM listed_symbols)
GROUP BY timestamp, symbol, price, volume, exchange
