-- uses: ticks
WITH loaded AS (SELECT *, timezone('UTC', processed_at)::DATE AS load_date FROM ticks),
loads AS (SELECT DISTINCT date, symbol, load_date AS valid_from FROM loaded)
SELECT date, symbol, (row_number() OVER bar)::INT AS version, valid_from,
    lead(valid_from) OVER bar AS valid_to,
    first(price ORDER BY timestamp, price) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY timestamp, price) AS close_price,
    sum(volume)::BIGINT AS total_volume
FROM loads JOIN loaded USING (date, symbol)
WHERE load_date <= valid_from
GROUP BY date, symbol, valid_from
WINDOW bar AS (PARTITION BY date, symbol ORDER BY valid_from)
