-- uses: constituent_records
WITH layouts AS (
    SELECT file_id, [lower(cell) FOR cell IN cells] AS header,
           coalesce(
               least(list_position(header, 'symbol'), list_position(header, 'symbols')),
               if(len(header) >= 3, 3, 1)
           ) AS symbol_at,
           list_position(header, 'industry') AS industry_at
    FROM constituent_records
    WHERE record_no = 1
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY record_no) AS pos, index_name,
       fetched_at, upper(replace(cells[symbol_at], 'ß', 'SS')) AS symbol,
       nullif(cells[industry_at], '') AS industry
FROM constituent_records JOIN layouts USING (file_id) JOIN constituent_files USING (file_id)
WHERE record_no > 1 AND symbol NOT IN ('', 'NAN')
