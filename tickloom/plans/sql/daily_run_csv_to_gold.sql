-- uses: vendor_ticks
SELECT timezone('UTC', timestamp)::DATE AS date, symbol,
    first(price ORDER BY timestamp, price) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY timestamp, price) AS close_price,
    sum(volume)::BIGINT AS total_volume
FROM vendor_ticks GROUP BY ALL
