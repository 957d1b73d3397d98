-- The non-empty lines of wide files as arrays of cells; line 1 is the header.
SELECT run_id, download_id, line_no, string_split(line, ',') AS cells,
       CASE WHEN line_no > 1 AND regexp_matches(line, '^\d{4}-\d\d-\d\d')
            THEN try_cast(line[:10] AS DATE)
       END AS bar_date
FROM wide_downloads,
     unnest([x FOR x IN string_split_regex(body, '\r?\n') IF x <> ''])
         WITH ORDINALITY AS l(line, line_no)
