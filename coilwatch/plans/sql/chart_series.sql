-- Each equity's last 90 closes, if it has that many and they are not all equal.
-- uses: bars_clean
SELECT ticker, list(close_px ORDER BY bar_date)[-90:] AS series
FROM bars_clean
WHERE ticker <> '^NSEI'
GROUP BY ticker
HAVING count(*) >= 90 AND list_min(series) < list_max(series)
