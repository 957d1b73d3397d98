-- uses: wide_lines, wide_layouts, wide_to_long
WITH dated AS (FROM wide_lines WHERE bar_date IS NOT NULL),
latest AS (
    SELECT run_id, b.*
    FROM wide_to_long b JOIN wide_downloads USING (download_id)
    QUALIFY download_id = max(download_id) OVER (PARTITION BY run_id, ticker, bar_date)
)
FROM (SELECT DISTINCT run_id, ticker FROM wide_layouts SEMI JOIN dated USING (download_id))
JOIN (SELECT DISTINCT run_id, bar_date FROM dated) USING (run_id)
LEFT JOIN latest USING (run_id, ticker, bar_date)
