-- Each equity's returns on the last 250 sessions, 0 where it has none, if it has at least 210.
-- uses: numbered_bars
WITH recent AS (
    SELECT bar_date FROM numbered_bars WHERE ticker = '^NSEI' ORDER BY bar_date DESC LIMIT 250
),
known AS (
    SELECT ticker, map_from_entries(list((bar_date, daily_return))) AS by_date,
           (SELECT list(r.bar_date ORDER BY r.bar_date) FROM recent r) AS days
    FROM numbered_bars SEMI JOIN recent USING (bar_date)
    WHERE ticker <> '^NSEI' AND daily_return IS NOT NULL
    GROUP BY ticker
    HAVING count(*) >= 210
)
SELECT ticker, [coalesce(by_date[d], 0) FOR d IN days] AS series
FROM known
WHERE list_min(series) < list_max(series)
