-- The preferred sound bar of each date and symbol, with its return.
WITH preferred AS (
    SELECT * FROM gold_bars
    WHERE date IS NOT NULL AND symbol IS NOT NULL AND total_volume >= 0
        AND low_price > 0 AND isfinite(high_price)
        AND open_price BETWEEN low_price AND high_price
        AND close_price BETWEEN low_price AND high_price
    QUALIFY 1 = row_number() OVER (PARTITION BY date, symbol
        ORDER BY (total_volume, close_price, open_price, high_price, low_price) DESC)
)
SELECT *, row_number() OVER history AS n, lag(close_price) OVER history AS previous_close,
    close_price / lag(close_price) OVER history - 1 AS daily_return
FROM preferred WINDOW history AS (PARTITION BY symbol ORDER BY date)
