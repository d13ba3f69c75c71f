-- uses: bars
WITH extremes AS (
    SELECT *, max(high_price) OVER past_year AS old_high, min(low_price) OVER past_year AS old_low
    FROM bars
    WINDOW past_year AS (PARTITION BY symbol ORDER BY date
        RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
), counts AS (
    SELECT date, count(*) FILTER (close_price > previous_close) AS advancers,
        count(*) FILTER (close_price < previous_close) AS decliners,
        count(*) FILTER (close_price = previous_close) AS unchanged,
        count(*) FILTER (high_price > old_high) AS new_highs,
        count(*) FILTER (low_price < old_low) AS new_lows
    FROM extremes GROUP BY date
)
SELECT *, (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline_line
FROM counts
