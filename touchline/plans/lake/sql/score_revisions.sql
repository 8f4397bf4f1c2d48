-- uses: accepted_documents
SELECT id AS doc_id, season, match_date, home_team, away_team,
       row_number() OVER (
           PARTITION BY season, match_date, home_team, away_team ORDER BY load_no
       )::INT AS revision_no,
       loaded_at AS revised_at, old_home, old_away,
       final_score_home AS new_home, final_score_away AS new_away,
       winner <> old_winner AS winner_changed
FROM (
    SELECT *, lag(final_score_home) OVER loads AS old_home,
           lag(final_score_away) OVER loads AS old_away, lag(winner) OVER loads AS old_winner
    FROM accepted_documents
    WHERE complete AND winner IS NOT NULL
    WINDOW loads AS (PARTITION BY season, match_date, home_team, away_team ORDER BY load_no)
)
WHERE old_home <> final_score_home OR old_away <> final_score_away
