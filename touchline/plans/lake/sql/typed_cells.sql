-- uses: document_fields, prepared_rows
-- The cells of lake documents and of feed rows, read as typed matches.
WITH cells AS (
    SELECT 'lake' AS origin, id, timestamp_inserted AS arrived, id_file,
           season, date_text, team_1, team_2, ht, ft
    FROM document_fields JOIN lake_docs USING (id, model)
    WHERE model = 'LEAGUE'
    UNION ALL
    SELECT 'feed', row_id, received_at, NULL, season, date_text, team_1, team_2, ht, ft
    FROM prepared_rows
), pieces AS (
    SELECT *,
           regexp_extract_all(date_text, '(?s)\([\pL\p{Nd}_]+\)\s(.+)\s', 1)[1] AS day_text,
           [trim(regexp_extract_all(cell, '([\pL\p{Nd}_\s]+)\s\(\d*\)', 1)[1], ' ')
            FOR cell IN [team_1, team_2]] AS teams,
           [if(regexp_full_match(piece, '\s*[+-]?\d+\s*'), try_cast(piece AS INT), NULL)
            FOR piece IN string_split(ht, '-')[:2]] AS half,
           [if(regexp_full_match(piece, '\s*[+-]?\d+\s*'), try_cast(piece AS INT), NULL)
            FOR piece IN string_split(ft, '-')[:2]] AS final
    FROM cells
)
SELECT origin, id, arrived, id_file, date_text, team_1, team_2, ht, ft, season,
       CASE WHEN regexp_full_match(day_text, '\s*\d\d?\s+[A-Za-z]{3}\s+\d{4}\s*')
                 AND day_text NOT LIKE '%0000%'
            THEN try_strptime(day_text, '%d %b %Y')::DATE END AS match_date,
       teams[1] AS home_team,
       teams[2] AS away_team,
       if(list_count(half) = 2, half[1], NULL) AS half_score_home,
       if(list_count(half) = 2, half[2], NULL) AS half_score_away,
       if(list_count(final) = 2, final[1], NULL) AS final_score_home,
       if(list_count(final) = 2, final[2], NULL) AS final_score_away,
       ['AWAY', 'DRAW', 'HOME'][2 + sign(final_score_home::BIGINT - final_score_away)] AS winner,
       season IS NULL
           OR (day_text IS NOT NULL AND match_date IS NULL)
           OR (ht IS NOT NULL AND half_score_home IS NULL)
           OR (ft IS NOT NULL AND final_score_home IS NULL) AS malformed,
       season IS NOT NULL AND match_date IS NOT NULL AND list_count(teams) = 2 AS complete
FROM pieces
