-- Each valid trade once, and whether some copy of it came within the hour.
SELECT ticker, traded_at, trade_id, price, qty, (traded_at AT TIME ZONE 'UTC')::DATE AS trade_date,
       min(received_at) <= traded_at + INTERVAL 1 HOUR AS timely
FROM trade_ticks
WHERE isfinite(price) AND price > 0 AND qty > 0
GROUP BY ticker, traded_at, trade_id, price, qty
