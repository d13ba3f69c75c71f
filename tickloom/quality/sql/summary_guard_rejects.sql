SELECT *, CASE
    WHEN timestamp IS NULL OR symbol IS NULL OR price IS NULL OR volume IS NULL THEN 'missing_field'
    WHEN NOT isfinite(price) OR price <= 0 THEN 'bad_price'
    WHEN volume < 0 THEN 'bad_volume' END AS reason
FROM silver_ticks WHERE reason IS NOT NULL
