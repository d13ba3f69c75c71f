-- uses: decoded_messages
SELECT message_id, publish_time, coalesce(octet_length(payload), 0) AS payload_bytes, reason
FROM tick_messages JOIN decoded_messages USING (message_id, publish_time) WHERE reason IS NOT NULL
