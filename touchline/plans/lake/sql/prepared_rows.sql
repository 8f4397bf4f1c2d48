-- uses: null_tokens, fold_ascii
-- Feed rows with null tokens made null and team cells folded.
SELECT r.* REPLACE (home.folded AS team_1, away.folded AS team_2)
FROM (
    SELECT row_id, received_at, sheet AS season,
           if(round_text IN (FROM null_tokens), NULL, round_text) AS round_text,
           if(date_text IN (FROM null_tokens), NULL, date_text) AS date_text,
           if(team_1 IN (FROM null_tokens), NULL, team_1) AS team_1,
           if(team_2 IN (FROM null_tokens), NULL, team_2) AS team_2,
           if(ht IN (FROM null_tokens), NULL, ht) AS ht,
           if(ft IN (FROM null_tokens), NULL, ft) AS ft,
           if(notes IN (FROM null_tokens), NULL, notes) AS notes
    FROM sheet_rows
) r
LEFT JOIN fold_ascii home ON home.cell = r.team_1
LEFT JOIN fold_ascii away ON away.cell = r.team_2
