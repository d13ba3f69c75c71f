-- uses: ticks
WITH labelled AS (
    SELECT date, symbol, price, volume, coalesce(sector, 'unknown') AS sector,
        coalesce(exchange, 'unknown') AS exchange
    FROM ticks LEFT JOIN listed_symbols USING (symbol)
)
SELECT date, sector, exchange, count(*) AS tick_count, count(DISTINCT symbol) AS symbols,
    sum(volume)::BIGINT AS total_volume, sum(price * volume) AS turnover
FROM labelled GROUP BY CUBE (date, sector, exchange) HAVING count(*) > 0
