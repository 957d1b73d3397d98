-- printf rounds the exact binary value, half to even.
-- uses: scores, download_plan
WITH winners AS (
    SELECT list_name, ticker, symbol, bar_date::VARCHAR AS bar_date,
           trunc(volume)::BIGINT AS shares, printf('%.4f', atr_ratio)::DOUBLE AS atr_ratio,
           [printf('%.2f', x)::DOUBLE FOR x IN [
               close_px, (volume / vol_sma_20 - 1) * 100, (close_px / resistance_50 - 1) * 100,
               relative_strength, resistance_50, sma_50, sma_200, return_50d, benchmark_return_50d
           ]] AS shown
    FROM download_plan JOIN scores USING (ticker)
    WHERE passes
)
SELECT list_name,
       row_number() OVER (PARTITION BY list_name ORDER BY shown[4] DESC, symbol, ticker)::INT
           AS rank_no,
       symbol, shown[1] AS close_px, shares AS volume, shown[2] AS volume_spike_pct,
       shown[3] AS distance_from_resistance_pct, atr_ratio, shown[4] AS relative_strength,
       shown[5] AS resistance_50, shown[6] AS sma_50, shown[7] AS sma_200, shown[8] AS return_50d,
       shown[9] AS benchmark_return_50d, bar_date
FROM winners
