-- uses: vendor_ticks
SELECT * EXCLUDE (file_name), now() AS processed_at FROM vendor_ticks
