-- uses: valid_trades
SELECT ticker,
       (time_bucket(INTERVAL 5 MINUTE, traded_at AT TIME ZONE 'UTC') - to_minutes(back))
           AT TIME ZONE 'UTC' AS interval_start,
       count(*) AS trades, sum(qty)::BIGINT AS volume, max(price) AS high_px,
       sum(price * qty) / sum(qty) AS vwap
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM valid_trades WHERE timely)
GROUP BY ALL
