-- uses: silver_to_daily_summary
WITH streamed AS (
    SELECT timezone('UTC', timestamp)::DATE AS date, symbol,
        first(price ORDER BY timestamp, price), max(price), min(price),
        last(price ORDER BY timestamp, price), sum(volume)::BIGINT
    FROM (SELECT DISTINCT * FROM bronze_ticks)
    WHERE timestamp IS NOT NULL AND isfinite(price) AND price > 0 AND volume >= 0
    GROUP BY ALL
)
SELECT * FROM (
    SELECT *, false AS provisional FROM silver_to_daily_summary
    UNION ALL SELECT *, true FROM streamed ANTI JOIN silver_to_daily_summary USING (date, symbol)
) SEMI JOIN listed_symbols USING (symbol)
