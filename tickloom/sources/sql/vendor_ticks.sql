-- uses: judged_lines
SELECT file_name, timestamp, symbol, price, volume, exchange, data_source
FROM judged_lines WHERE verdict = 'accepted'
