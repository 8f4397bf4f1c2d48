-- uses: season_rank
WITH merits AS (
    SELECT r.season, r.team, r.total_points, r.season_rank,
           coalesce(sum(s.points) FILTER (o.total_points = r.total_points AND o.team <> r.team),
                    0)::BIGINT AS tied_points,
           coalesce(sum(s.scored::BIGINT - s.conceded), 0)::BIGINT AS goal_difference
    FROM season_rank r
    JOIN match_sides s USING (season, team)
    LEFT JOIN season_rank o ON o.season = r.season AND o.team = s.opponent
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (
           PARTITION BY season
           ORDER BY total_points DESC, tied_points DESC, goal_difference DESC, team) AS merit_rank,
       (season_rank <= 7) <> (merit_rank <= 7) AS top7_changed
FROM merits
