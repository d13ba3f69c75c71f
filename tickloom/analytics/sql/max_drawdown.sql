-- uses: bars
WITH falls AS (
    SELECT symbol, date AS trough,
        max(close_price) OVER (PARTITION BY symbol ORDER BY date) AS peak,
        1 - close_price / peak AS depth
    FROM bars
), worst AS (
    SELECT * FROM falls WHERE depth > 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY depth DESC, trough) = 1
)
SELECT symbol, coalesce(depth, 0) AS max_drawdown,
    max(date) FILTER (date < trough AND close_price = peak) AS peak_date, trough AS trough_date,
    min(date) FILTER (date > trough AND close_price >= peak) AS recovery_date
FROM bars LEFT JOIN worst USING (symbol) GROUP BY ALL
