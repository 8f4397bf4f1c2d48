-- uses: season_standings
SELECT season, team,
       row_number() OVER (PARTITION BY season ORDER BY total_points DESC, team) AS season_rank,
       total_points::BIGINT AS total_points, goals_favor::BIGINT AS total_score
FROM season_standings
