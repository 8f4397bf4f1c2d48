-- uses: typed_cells
-- What the usable rows of the feed last said about each match.
SELECT min(id) AS id, season, match_date, home_team, away_team,
       arg_max(COLUMNS('_score_|^winner$'), (arrived, id)),
       min(arrived) FILTER (winner IS NULL) AS announced_at,
       min(arrived) FILTER (winner IS NOT NULL) AS reported_at
FROM typed_cells
WHERE origin = 'feed' AND complete AND NOT malformed
GROUP BY season, match_date, home_team, away_team
