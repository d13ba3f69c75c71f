-- uses: adjusted_close_history
WITH gaps AS (
    SELECT date, symbol, lag(date) OVER history AS previous_date,
        close_price / lag(close_price) OVER history - 1 AS raw_return,
        adjusted_close / lag(adjusted_close) OVER history - 1 AS adjusted_return
    FROM adjusted_close_history
    WINDOW history AS (PARTITION BY symbol ORDER BY date)
    QUALIFY greatest(abs(raw_return), abs(adjusted_return)) > 0.25 + 1e-9
)
SELECT *, CASE
    WHEN abs(adjusted_return) <= 0.25 + 1e-9 THEN 'explained'
    WHEN abs(raw_return) <= 0.25 + 1e-9 OR EXISTS (
        FROM corporate_actions AS notice
        WHERE notice.symbol = gaps.symbol AND ex_date > previous_date AND ex_date <= date
            AND isfinite(split_ratio) AND split_ratio > 0 AND split_ratio <> 1
    ) THEN 'contradicted'
    ELSE 'unannounced' END AS finding
FROM gaps
