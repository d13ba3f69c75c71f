WITH judged AS (
    SELECT timezone('UTC', timestamp)::DATE AS date, data_source,
        unnest(['required_fields', 'symbol', 'price', 'volume', 'exchange']) AS rule,
        unnest([
            timestamp IS NULL OR symbol IS NULL OR price IS NULL OR volume IS NULL
                OR exchange IS NULL OR data_source IS NULL,
            symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM listed_symbols),
            NOT isfinite(price) OR price <= 0,
            volume < 0,
            exchange NOT IN ('NSE', 'BSE')]) AS fails
    FROM bronze_ticks
)
SELECT date, data_source, rule, count(*) AS checked, count(*) FILTER (fails) AS failed,
    failed / checked AS fail_rate
FROM judged GROUP BY date, data_source, rule
