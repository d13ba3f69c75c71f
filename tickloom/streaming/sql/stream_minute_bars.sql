-- uses: on_time_ticks
SELECT symbol, minute_start AS bar_start,
    first(price ORDER BY timestamp, price) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY timestamp, price) AS close_price,
    sum(volume)::BIGINT AS total_volume, count(*) AS tick_count
FROM on_time_ticks GROUP BY ALL
