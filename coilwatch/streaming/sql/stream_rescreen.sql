-- uses: gate_scorecard
FROM gate_scorecard
