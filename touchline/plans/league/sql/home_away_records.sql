-- uses: match_sides
SELECT season, team, side,
       sum(scored)::BIGINT AS goals_favor, sum(conceded)::BIGINT AS goals_against,
       coalesce(sum(s.points), 0)::BIGINT AS points,
       count(*) FILTER (s.points = 3) AS wins,
       count(*) FILTER (s.points = 1) AS draws,
       count(*) FILTER (s.points = 0) AS losses,
       count(match_date) AS games_played
FROM match_sides s
GROUP BY season, team, side
