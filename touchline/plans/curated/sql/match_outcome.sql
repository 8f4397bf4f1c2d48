SELECT *, ['AWAY', 'DRAW', 'HOME'][2 + sign(final_score_home::BIGINT - final_score_away)] AS winner
FROM league_matches
