-- uses: match_sides
WITH counted AS (
    SELECT *, date_trunc('month', match_date)::DATE AS month
    FROM match_sides WHERE match_date IS NOT NULL AND points IS NOT NULL
), totals AS (
    SELECT m.season, m.month AS month_start, team, count(*) AS played,
           sum(c.points)::BIGINT AS points,
           sum(scored::BIGINT - conceded)::BIGINT AS goal_difference
    FROM (SELECT DISTINCT season, month FROM counted) m
    JOIN counted c ON c.season = m.season AND c.month <= m.month
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY season, month_start ORDER BY points DESC, team) AS position
FROM totals
