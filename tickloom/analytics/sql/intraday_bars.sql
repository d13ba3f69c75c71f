-- uses: ticks
SELECT width_minutes, symbol,
    to_timestamp(floor(epoch(timestamp) / (60 * width_minutes)) * 60 * width_minutes) AS bar_start,
    first(price ORDER BY timestamp, price) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY timestamp, price) AS close_price,
    sum(volume)::BIGINT AS total_volume, count(*) AS tick_count
FROM (SELECT *, unnest([1, 5, 15, 60]) AS width_minutes FROM ticks) GROUP BY ALL
