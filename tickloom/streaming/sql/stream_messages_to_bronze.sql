-- uses: decoded_messages
SELECT timestamp, symbol, price, volume, exchange, data_source
FROM tick_messages JOIN decoded_messages USING (message_id) WHERE reason IS NULL
