-- uses: history_load
SELECT ticker, if(suffix(ticker, '.NS'), ticker[:-4], ltrim(ticker, '^')) AS symbol,
       list(bar_date ORDER BY bar_date)[-90:] AS dates,
       list(close_px ORDER BY bar_date)[-90:] AS closes
FROM history_load
WHERE ticker <> '^NSEI'
GROUP BY ticker
