-- uses: ticks
WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY timestamp, symbol, exchange, data_source, price, volume
            ORDER BY processed_at) AS copy,
        rank() OVER (PARTITION BY timestamp, symbol, exchange, data_source
            ORDER BY processed_at) AS load_rank
    FROM ticks WHERE processed_at IS NOT NULL
)
SELECT date, data_source, count(*) AS ticks,
    count(*) FILTER (copy = 1 AND load_rank = 1) AS first_reports,
    count(*) FILTER (copy = 1 AND load_rank > 1) AS restatements,
    count(*) FILTER (copy > 1) AS copies
FROM numbered GROUP BY date, data_source
