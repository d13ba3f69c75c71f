WITH cells AS (
    SELECT 'bronze' AS layer, * FROM (UNPIVOT
        (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM bronze_ticks)
        ON COLUMNS(*))
    UNION ALL SELECT 'silver', * FROM (UNPIVOT
        (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM silver_ticks)
        ON COLUMNS(*))
    UNION ALL SELECT 'gold', * FROM (UNPIVOT
        (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM gold_bars)
        ON COLUMNS(*))
), typed AS (
    SELECT layer, name AS column_name,
        CASE WHEN value.kind IN ('DOUBLE', 'BIGINT') THEN TRY_CAST(value.text AS DOUBLE) END
            AS number,
        if(number = 0, '0', value.text) AS text
    FROM cells
)
SELECT layer, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
    count(DISTINCT text) AS distinct_count, count(*) FILTER (NOT isfinite(number)) AS non_finite,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value
FROM typed GROUP BY ALL
