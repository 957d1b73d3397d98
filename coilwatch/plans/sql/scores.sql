-- The verdicts of the default run.
-- uses: default_run as runs, run_scores
FROM run_scores
