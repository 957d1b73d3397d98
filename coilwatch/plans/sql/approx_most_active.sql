-- uses: valid_trades
SELECT trade_date, ticker, count(*) AS trades,
       (sum(count(*)) OVER (PARTITION BY trade_date))::BIGINT AS day_trades
FROM valid_trades
GROUP BY trade_date, ticker
QUALIFY 200 * trades >= day_trades
