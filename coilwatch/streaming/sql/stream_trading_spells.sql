-- uses: valid_trades
WITH marked AS (
    SELECT *, traded_at - INTERVAL 30 MINUTE
               > lag(traded_at) OVER (PARTITION BY ticker ORDER BY traded_at) AS after_pause
    FROM valid_trades
    WHERE timely
)
SELECT ticker, min(traded_at) AS first_trade_at, max(traded_at) AS last_trade_at,
       count(*) AS trades, sum(qty)::BIGINT AS volume
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY ticker ORDER BY traded_at) AS spell
    FROM marked
)
GROUP BY ticker, spell
