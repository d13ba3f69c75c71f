-- uses: ticks
WITH levels AS (
    SELECT date, symbol, price, sum(volume) AS traded,
        sum(sum(volume)) OVER (PARTITION BY date, symbol ORDER BY price) AS up_to,
        sum(sum(volume)) OVER (PARTITION BY date, symbol) AS total
    FROM ticks GROUP BY date, symbol, price
)
SELECT date, symbol, total::BIGINT AS total_volume,
    first(price ORDER BY traded DESC, price) AS busiest_price,
    max(traded)::BIGINT AS busiest_volume,
    min(price) FILTER (up_to * 100 >= total * 15) AS price_15,
    min(price) FILTER (up_to * 100 >= total * 50) AS price_50,
    min(price) FILTER (up_to * 100 >= total * 85) AS price_85
FROM levels WHERE total > 0 GROUP BY ALL
