-- Every symbol that an index ever held, in each of its snapshots: is it there, and was it before?
-- uses: constituents_parse
WITH sightings AS (SELECT DISTINCT file_id, symbol, true AS seen FROM constituents_parse)
SELECT index_name, symbol, file_id, fetched_at, seen IS TRUE AS present,
       lag(seen) OVER w IS TRUE AS was_present, lag(file_id) OVER w AS previous_file_id,
       lead(fetched_at) OVER w AS next_fetched_at, row_number() OVER w AS snapshot_no
FROM (SELECT DISTINCT index_name, file_id, fetched_at FROM constituents_parse)
JOIN (SELECT DISTINCT index_name, symbol FROM constituents_parse) USING (index_name)
LEFT JOIN sightings USING (file_id, symbol)
WINDOW w AS (PARTITION BY index_name, symbol ORDER BY fetched_at, file_id)
