WITH checked AS (
    SELECT *, CASE
        WHEN date IS NULL OR symbol IS NULL OR total_volume IS NULL
            OR open_price + high_price + low_price + close_price IS NULL THEN 'missing_field'
        WHEN least(open_price, high_price, low_price, close_price) <= 0
            OR NOT isfinite(greatest(open_price, high_price, low_price, close_price))
            THEN 'bad_price'
        WHEN high_price < low_price THEN 'high_below_low'
        WHEN open_price NOT BETWEEN low_price AND high_price
            OR close_price NOT BETWEEN low_price AND high_price THEN 'outside_range'
        WHEN total_volume < 0 THEN 'bad_volume' END AS fault
    FROM gold_bars
)
SELECT * EXCLUDE (fault),
    coalesce(fault, if(row_number() OVER rivals = 1, 'kept', 'superseded')) AS verdict
FROM checked
WINDOW rivals AS (PARTITION BY date, symbol, fault
    ORDER BY (total_volume, close_price, open_price, high_price, low_price) DESC)
