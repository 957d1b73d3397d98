-- uses: signal_history, membership_history
SELECT index_name, ticker, bar_date,
       bool_or(valid_from <= moment AND (valid_to IS NULL OR moment < valid_to)) AS member_then,
       bool_or(valid_to IS NULL) AS member_now, relative_strength
FROM (SELECT *, (bar_date + TIME '10:30:00') AT TIME ZONE 'UTC' AS moment FROM signal_history)
JOIN membership_history ON ticker = symbol || '.NS'
GROUP BY ALL
HAVING member_then OR member_now
