-- uses: silver_to_daily_summary
SELECT *, 'kept' AS change FROM gold_bars ANTI JOIN silver_to_daily_summary USING (date, symbol)
UNION ALL SELECT *, 'replaced' FROM silver_to_daily_summary SEMI JOIN gold_bars USING (date, symbol)
UNION ALL SELECT *, 'inserted' FROM silver_to_daily_summary ANTI JOIN gold_bars USING (date, symbol)
