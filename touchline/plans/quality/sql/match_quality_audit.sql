-- uses: season_years
FROM (
    SELECT id, unnest([
        if(match_date IS NULL, 'no_date', NULL),
        if(home_team IS NULL OR away_team IS NULL, 'no_team', NULL),
        if(home_team = away_team, 'plays_itself', NULL),
        if(list_count(half) = 1 OR list_count(final) = 1, 'one_sided_score', NULL),
        if(list_count(half) > 0 AND list_count(final) = 0, 'half_without_final', NULL),
        if(half[1] > final[1] OR half[2] > final[2], 'half_exceeds_final', NULL),
        if(list_min(half || final) < 0, 'negative_score', NULL),
        if(year(match_date) NOT BETWEEN year AND year + 1, 'date_outside_season', NULL)
    ]) AS problem, season
    FROM (SELECT *, [half_score_home, half_score_away] AS half,
                 [final_score_home, final_score_away] AS final
          FROM league_matches JOIN season_years USING (season))
)
WHERE problem IS NOT NULL
