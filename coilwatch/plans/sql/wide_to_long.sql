-- uses: wide_lines, wide_layouts
WITH parsed AS (
    SELECT download_id, ticker, bar_date, [if(isfinite(x), x, NULL) FOR x IN [
        try_cast(regexp_extract(
            cells[place], '^[\pZ\t-\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\pZ\t-\r]*$', 1
        ) AS DOUBLE)
        FOR place IN places
    ]] AS v
    FROM wide_lines JOIN wide_layouts USING (download_id)
    WHERE bar_date IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY download_id, bar_date)
)
SELECT download_id, ticker, bar_date, v[1] AS open_px, v[2] AS high_px, v[3] AS low_px,
       v[4] AS close_px, greatest(v[5], 0) AS volume
FROM parsed
WHERE v[4] IS NOT NULL AND v[5] IS NOT NULL
