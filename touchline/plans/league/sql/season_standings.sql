-- uses: home_away_records
SELECT season, team,
       sum(points)::INT AS total_points,
       sum(r.games_played)::INT AS games_played,
       if(count(r.goals_against) = 2, sum(r.goals_against), NULL)::INT AS goals_against,
       sum(r.draws)::INT AS draws, sum(r.wins)::INT AS wins, sum(r.losses)::INT AS losses,
       if(count(r.goals_favor) = 2, sum(r.goals_favor), NULL)::INT AS goals_favor,
       (((20000 * sum(r.wins) + sum(r.games_played)) // nullif(2 * sum(r.games_played), 0))::BIGINT
        * 0.01)::DECIMAL(18, 2) AS win_ratio
FROM home_away_records r
GROUP BY season, team
HAVING count(*) = 2
