-- uses: indicator_table, numbered_bars
SELECT bar_date, count(*) AS tickers,
       count(*) FILTER (i.close_px > previous_close) AS advancers,
       count(*) FILTER (i.close_px < previous_close) AS decliners,
       count(sma_200) AS with_sma_200, count(*) FILTER (i.close_px > sma_200) AS above_sma_200,
       count(*) FILTER (i.close_px > resistance_50) AS new_highs,
       (sum(advancers - decliners) OVER (ORDER BY bar_date))::BIGINT AS advance_decline_line
FROM indicator_table i JOIN numbered_bars USING (ticker, bar_date)
WHERE ticker <> '^NSEI'
GROUP BY bar_date
