-- uses: match_sides
-- A team's dated, decided matches against anyone but itself.
FROM match_sides
WHERE match_date IS NOT NULL AND points IS NOT NULL AND team IS DISTINCT FROM opponent
