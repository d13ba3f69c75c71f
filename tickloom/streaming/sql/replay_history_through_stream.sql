-- uses: ticks
WITH sent AS (
    SELECT * REPLACE (printf('%.2f', price)::DOUBLE AS price)
    FROM ticks SEMI JOIN listed_symbols USING (symbol)
    WHERE exchange IN ('NSE', 'BSE') AND data_source IS NOT NULL
)
SELECT date, symbol, first(price ORDER BY timestamp, price) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY timestamp, price) AS close_price,
    sum(volume)::BIGINT AS total_volume
FROM sent WHERE price > 0 GROUP BY ALL
