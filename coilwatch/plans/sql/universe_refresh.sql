-- uses: constituent_records, constituents_parse
WITH newest AS (
    SELECT index_name, file_id, (
        SELECT coalesce(list(symbol ORDER BY pos), [])
        FROM constituents_parse p
        WHERE p.file_id = f.file_id
    ) AS symbols
    FROM constituent_files f SEMI JOIN constituent_records USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY index_name ORDER BY fetched_at DESC, file_id DESC) = 1
)
SELECT index_name,
       CASE WHEN file_id IS NULL THEN 'failed' WHEN len(symbols) < 400 THEN 'short' ELSE 'ok' END
           AS status,
       file_id, len(symbols) AS symbol_count, symbols
FROM (SELECT DISTINCT index_name FROM constituent_files) LEFT JOIN newest USING (index_name)
