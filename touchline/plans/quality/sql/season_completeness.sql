-- uses: season_roster
WITH pairings AS (
    SELECT season, count(final_score_home::BIGINT + final_score_away) AS n_decided
    FROM league_matches
    WHERE home_team <> away_team
    GROUP BY season, home_team, away_team
), seasons AS (
    SELECT season, count(*) AS n_rows,
           (SELECT count(*) FROM season_roster r WHERE r.season = m.season) AS n_teams
    FROM league_matches m
    GROUP BY season
)
SELECT season, n_rows, n_teams, n_teams * (n_teams - 1) AS expected_pairings,
       count(n_decided) AS listed_pairings,
       count(*) FILTER (n_decided >= 1) AS decided_pairings,
       count(*) FILTER (n_decided >= 2) AS repeated_pairings,
       expected_pairings - listed_pairings AS missing_pairings,
       expected_pairings > 0 AND decided_pairings = expected_pairings
           AND repeated_pairings = 0 AS is_complete
FROM seasons LEFT JOIN pairings USING (season)
GROUP BY season, n_rows, n_teams
