-- uses: download_plan, history_load, deliveries
WITH lacking AS (
    SELECT list_name, pos, if(suffix(ticker, '.NS'), ticker[:-4], ltrim(ticker, '^')) AS symbol,
           ticker NOT IN (SELECT ticker FROM deliveries) AS undelivered
    FROM download_plan ANTI JOIN history_load USING (ticker)
    WHERE NOT is_benchmark
)
SELECT list_name, count(*) AS missing, count(*) FILTER (undelivered) AS never_delivered,
       array_to_string(list(symbol ORDER BY pos)[:15], ', ')
           || if(count(*) > 15, ' (+' || (count(*) - 15) || ' more)', '') AS preview
FROM lacking
GROUP BY list_name
