-- uses: home_away_records
SELECT * EXCLUDE (side) FROM home_away_records WHERE side = 'AWAY'
