-- uses: bars_clean
SELECT ticker, period, date_trunc(period, bar_date)::DATE AS period_start,
       first(open_px ORDER BY bar_date) FILTER (open_px IS NOT NULL) AS open_px,
       max(high_px) AS high_px, min(low_px) AS low_px,
       last(close_px ORDER BY bar_date) AS close_px,
       sum(volume) AS volume, count(*)::INT AS bars, max(bar_date) AS last_date
FROM (SELECT *, unnest(['week', 'month']) AS period FROM bars_clean)
GROUP BY ALL
