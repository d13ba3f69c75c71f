-- uses: vendor_ticks
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY file_name) AS size
    FROM (SELECT DISTINCT * FROM vendor_ticks)
)
SELECT a.file_name AS first_file, b.file_name AS second_file, a.size AS first_ticks,
    b.size AS second_ticks, count(*) AS shared_ticks,
    count(*) = greatest(a.size, b.size) AS identical
FROM contents AS a JOIN contents AS b
    USING (timestamp, symbol, price, volume, exchange, data_source)
WHERE a.file_name < b.file_name
GROUP BY a.file_name, b.file_name, a.size, b.size
HAVING 2 * count(*) >= least(a.size, b.size)
