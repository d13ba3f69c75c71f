-- uses: ticks
WITH stored AS (
    SELECT timestamp::DATE AS date, count(*) AS row_count
    FROM silver_ticks WHERE timestamp IS NOT NULL GROUP BY ALL
),
usable AS (
    SELECT date, count(*) AS n, count(DISTINCT symbol) AS bars, sum(volume)::BIGINT AS volume,
        count(DISTINCT (timestamp, symbol, price, volume, exchange, data_source)) AS different,
        count(DISTINCT symbol) FILTER (symbol IN (SELECT symbol FROM listed_symbols)) AS covered
    FROM ticks GROUP BY date
),
counted AS (
    SELECT date, row_count, coalesce(n, 0) AS tick_count, coalesce(n - different, 0) AS copies,
        coalesce(covered, 0) AS covered_symbols, bars, volume,
        (SELECT count(*) FROM listed_symbols) AS listed
    FROM stored LEFT JOIN usable USING (date)
),
judged AS (
    SELECT *, CASE
        WHEN date NOT IN (SELECT trade_date FROM trading_days) THEN 'closed_day'
        WHEN tick_count * 10 < row_count * 9 THEN 'bad_rows'
        WHEN copies * 10 > tick_count THEN 'repeated_load'
        WHEN covered_symbols * 2 < listed THEN 'low_coverage'
        ELSE 'released' END AS verdict
    FROM counted
)
SELECT * EXCLUDE (bars, volume, listed),
    IF(verdict = 'released', bars, 0) AS released_bars,
    IF(verdict = 'released', volume, 0) AS released_volume
FROM judged
