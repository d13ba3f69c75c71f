-- uses: on_time_ticks
SELECT symbol, to_timestamp((floor(epoch(timestamp) / 300) - back) * 300) AS window_start,
    count(*) AS tick_count, sum(volume)::BIGINT AS total_volume,
    sum(price * volume) / nullif(sum(volume), 0) AS vwap
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM on_time_ticks) GROUP BY ALL
