-- uses: ticks
WITH instants AS (
    SELECT date, symbol, timestamp, (min(price) + max(price)) / 2 AS price, sum(volume) AS volume
    FROM ticks GROUP BY ALL
), changes AS (
    SELECT *, nullif(sign(price - lag(price) OVER day), 0) AS change
    FROM instants WINDOW day AS (PARTITION BY date, symbol ORDER BY timestamp)
), sides AS (
    SELECT *, last_value(change IGNORE NULLS) OVER day AS side
    FROM changes WINDOW day AS (PARTITION BY date, symbol ORDER BY timestamp)
)
SELECT date, symbol, sum(if(side = 1, volume, 0))::BIGINT AS bought,
    sum(if(side = -1, volume, 0))::BIGINT AS sold,
    (sum(volume) - bought - sold)::BIGINT AS undecided,
    (bought - sold) / nullif(bought + sold, 0) AS imbalance
FROM sides GROUP BY date, symbol
