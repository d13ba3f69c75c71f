-- uses: ticks
SELECT date, data_source, count(*) AS ticks,
    count(*) FILTER (timezone('UTC', processed_at) < date + 2) / count(*) AS on_time_share,
    (timezone('UTC', max(processed_at))::DATE - date)::INT AS worst_delay_days,
    min(processed_at) AS first_load, max(processed_at) AS last_load
FROM ticks WHERE processed_at IS NOT NULL GROUP BY date, data_source
