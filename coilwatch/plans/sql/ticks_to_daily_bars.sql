-- uses: valid_trades
SELECT ticker, trade_date AS bar_date,
       first(price ORDER BY traded_at, trade_id, price, qty) AS open_px,
       max(price) AS high_px, min(price) AS low_px,
       last(price ORDER BY traded_at, trade_id, price, qty) AS close_px,
       sum(qty)::BIGINT AS volume, count(*) AS trades, sum(price * qty) / sum(qty) AS vwap
FROM valid_trades
GROUP BY ticker, trade_date
