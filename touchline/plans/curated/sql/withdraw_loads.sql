-- uses: accepted_documents
WITH replayed AS (
    SELECT min(id) AS first_doc_id, model, season, match_date, home_team, away_team, team,
           bool_or(stays) AS survives,
           arg_max(COLUMNS('.*_score_.*|^profit$|^investment$'), load_no) AS "old_\0",
           arg_max(COLUMNS('.*_score_.*|^profit$|^investment$|^winner$'), load_no)
               FILTER (stays) AS "\0"
    FROM (SELECT *, strftime(loaded_at, '%Y-%m') <> '2023-06' AS stays FROM accepted_documents)
    GROUP BY model, season, match_date, home_team, away_team, team, if(complete, NULL, id)
)
SELECT first_doc_id, if(model = 'LEAGUE', 'match', 'offer') AS entity,
       CASE WHEN NOT survives THEN 'deleted'
            WHEN earlier IS DISTINCT FROM later THEN 'reverted' ELSE 'unchanged' END AS action,
       season, match_date, home_team, away_team,
       half_score_home, half_score_away, final_score_home, final_score_away, winner,
       team, profit, investment
FROM (
    SELECT *, [*COLUMNS('^old_')] AS earlier, [*COLUMNS('^(half|final|profit|investment)')] AS later
    FROM replayed
)
