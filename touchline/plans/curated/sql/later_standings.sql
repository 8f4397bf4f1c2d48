-- uses: season_standings
-- A second name for the standings, under which they can be taken over other matches.
FROM season_standings
