-- uses: watchlist_screen_runs
SELECT * EXCLUDE (list_name) FROM watchlist_screen_runs WHERE list_name = 'main'
