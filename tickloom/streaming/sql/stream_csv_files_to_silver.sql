-- uses: vendor_ticks
SELECT *, now() AS processed_at FROM vendor_ticks
