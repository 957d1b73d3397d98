-- uses: source_bars
SELECT * EXCLUDE (origin) FROM source_bars WHERE origin = 'batch'
