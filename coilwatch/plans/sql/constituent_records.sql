-- The records of readable member lists as arrays of trimmed cells; record 1 is the header.
-- Unlike the job, this takes a quote in the middle of a field for an opening one.
WITH bodies AS (
    SELECT file_id, regexp_replace(body, '^\x{feff}', '') AS content
    FROM constituent_files
    WHERE http_status = 200 AND (length(body) - length(replace(body, '"', ''))) % 2 = 0
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS record_no, [
           regexp_replace(
               if(prefix(cell, '"'), replace(rtrim(cell, E'\r')[2:-2], '""', '"'), cell),
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
           )
           FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)
       ] AS cells
FROM bodies,
     unnest(regexp_extract_all(content, '(?:"[^"]*"|[^"\n])+')) WITH ORDINALITY AS l(line, line_no)
WHERE line <> E'\r'
