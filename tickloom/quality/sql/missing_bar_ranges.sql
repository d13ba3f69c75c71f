WITH sessions AS (
    SELECT trade_date AS date, row_number() OVER (ORDER BY trade_date) AS n FROM trading_days
    WHERE trade_date BETWEEN (SELECT min(date) FROM gold_bars) AND (SELECT max(date) FROM gold_bars)
), missing AS (
    SELECT symbol, date, n - row_number() OVER (PARTITION BY symbol ORDER BY date) AS run
    FROM listed_symbols JOIN sessions ON listed_on IS NULL OR date >= listed_on
    ANTI JOIN gold_bars USING (symbol, date)
)
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS missing_days
FROM missing GROUP BY symbol, run
