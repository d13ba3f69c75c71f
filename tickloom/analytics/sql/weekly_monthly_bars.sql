-- uses: bars
SELECT period, date_trunc(period, date)::DATE AS period_start, symbol,
    first(open_price ORDER BY date) AS open_price, max(high_price) AS high_price,
    min(low_price) AS low_price, last(close_price ORDER BY date) AS close_price,
    sum(total_volume)::BIGINT AS total_volume, count(*) AS bar_count
FROM (SELECT *, unnest(['week', 'month']) AS period FROM bars) GROUP BY ALL
