-- uses: scores, constituents_parse
WITH named AS (
    SELECT symbol || '.NS' AS ticker, last(industry ORDER BY fetched_at, file_id, pos) AS latest
    FROM constituents_parse
    WHERE industry IS NOT NULL
    GROUP BY symbol
)
SELECT coalesce(latest, 'unknown') AS industry, count(*) AS tickers,
       count(*) FILTER (trend_ok) AS trending, count(*) FILTER (passes) AS breakouts,
       median(relative_strength) AS median_strength,
       first(ticker ORDER BY return_50d DESC, ticker) AS leader
FROM scores LEFT JOIN named USING (ticker)
WHERE ready
GROUP BY ALL
