-- uses: live_ticks
SELECT *, to_timestamp(floor(epoch(timestamp) / 60) * 60) AS minute_start
FROM live_ticks WHERE abs(delay_seconds) <= 600
