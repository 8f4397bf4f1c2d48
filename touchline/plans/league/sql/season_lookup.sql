-- uses: season_standings
FROM season_standings WHERE season IN (SELECT season FROM season_requests)
