-- uses: bars
SELECT date, symbol, total_volume,
    median(total_volume::DOUBLE) OVER (PARTITION BY symbol ORDER BY date
        ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS median_volume,
    total_volume / median_volume AS volume_ratio
FROM bars QUALIFY n > 20 AND median_volume > 0 AND total_volume > 3 * median_volume
