-- uses: bars_clean, alias_chain_closure
FROM (
    SELECT coalesce(final_symbol || '.NS', b.ticker) AS ticker, bar_date,
           b.ticker AS source_ticker, coalesce(c.hops, 0) AS hops,
           open_px, high_px, low_px, close_px, volume
    FROM bars_clean b
    LEFT JOIN alias_chain_closure c ON b.ticker = c.symbol || '.NS' AND c.status = 'ok'
)
QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY hops, source_ticker) = 1
