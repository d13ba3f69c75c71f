-- uses: decoded_messages, judged_lines, summary_guard_rejects, ticks
WITH outcomes AS (
    SELECT 'stream' AS job, CASE
        WHEN row_number() OVER (PARTITION BY message_id) > 1 THEN 'redelivery'
        WHEN reason IS NOT NULL THEN reason
        WHEN timestamp IS NULL OR symbol IS NULL OR exchange IS NULL OR data_source IS NULL
            THEN 'missing_field'
        WHEN symbol NOT IN (SELECT symbol FROM listed_symbols) THEN 'unknown_symbol'
        WHEN price <= 0 THEN 'nonpositive_price'
        WHEN volume < 0 THEN 'negative_volume'
        WHEN exchange NOT IN ('NSE', 'BSE') THEN 'bad_exchange'
        ELSE 'accepted' END AS outcome
    FROM tick_messages JOIN decoded_messages USING (message_id)
    UNION ALL SELECT 'load', verdict FROM judged_lines
    UNION ALL SELECT 'summary', reason FROM summary_guard_rejects
    UNION ALL SELECT 'summary', 'accepted' FROM ticks
)
SELECT job, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
