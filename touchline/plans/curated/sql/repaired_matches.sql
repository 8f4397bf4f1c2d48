-- uses: null_key_cleanup, stale_fixtures
SELECT * EXCLUDE (n_removed)
FROM null_key_cleanup
WHERE id NOT IN (SELECT id FROM stale_fixtures) AND (home_team = away_team) IS NOT TRUE
