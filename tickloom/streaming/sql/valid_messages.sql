-- uses: live_ticks
SELECT * FROM live_ticks SEMI JOIN listed_symbols USING (symbol)
WHERE exchange IN ('NSE', 'BSE') AND data_source IS NOT NULL
