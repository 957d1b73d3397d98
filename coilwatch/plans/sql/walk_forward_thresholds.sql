-- uses: threshold_signals, judged_history
WITH per_quarter AS (
    SELECT *, date_trunc('quarter', bar_date)::DATE AS own_quarter,
           unnest((SELECT list(DISTINCT date_trunc('quarter', bar_date)::DATE) FROM judged_history))
               AS quarter_start
    FROM threshold_signals
),
counted AS (
    SELECT quarter_start, volume_multiple, chase_limit, volume_floor, min_streak,
           count(*) FILTER (date_in_20 < quarter_start) AS train_signals,
           count(*) FILTER (date_in_20 < quarter_start AND won) AS train_wins,
           count(*) FILTER (own_quarter = quarter_start) AS signals,
           count(won) FILTER (own_quarter = quarter_start) AS evaluated,
           count(*) FILTER (own_quarter = quarter_start AND won) AS wins
    FROM per_quarter
    GROUP BY ALL
)
FROM counted
QUALIFY row_number() OVER (
    PARTITION BY quarter_start
    ORDER BY (train_wins + 1) / (train_signals + 2) DESC,
             volume_multiple, chase_limit, volume_floor, min_streak
) = 1
