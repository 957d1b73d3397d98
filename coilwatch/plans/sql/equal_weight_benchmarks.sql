-- uses: numbered_bars, membership_history
SELECT index_name, bar_date, count(*) AS members, avg(daily_return) AS return_pct,
       100 * product(1 + return_pct / 100) OVER (PARTITION BY index_name ORDER BY bar_date) AS level
FROM (SELECT *, (bar_date + TIME '10:30:00') AT TIME ZONE 'UTC' AS moment FROM numbered_bars)
JOIN membership_history ON ticker = symbol || '.NS'
WHERE daily_return IS NOT NULL AND valid_from <= moment AND (valid_to IS NULL OR moment < valid_to)
GROUP BY index_name, bar_date
