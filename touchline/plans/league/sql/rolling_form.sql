-- uses: team_results
SELECT id, side, team, count(points)::INT AS n_previous,
       coalesce(sum(points), 0)::INT AS form_points,
       coalesce(sum(scored), 0)::BIGINT AS form_goals_favor,
       coalesce(sum(conceded), 0)::BIGINT AS form_goals_against,
       min(days_before)::INT AS rest_days
FROM (
    SELECT s.id, s.side, s.team, r.points, r.scored, r.conceded,
           s.match_date - r.match_date AS days_before
    FROM match_sides s LEFT JOIN team_results r ON r.team = s.team AND r.match_date < s.match_date
    WHERE s.match_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY s.id, s.side ORDER BY r.match_date DESC, r.id DESC) <= 5
)
GROUP BY ALL
