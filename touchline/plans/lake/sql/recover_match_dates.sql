-- uses: typed_documents, batch_audit
WITH texts AS (
    SELECT id, unnest([1, 2]) AS text_no,
           trim(regexp_replace(unnest([
               regexp_extract(date_text, '(?s)\([\pL\p{Nd}_]+\)[\s\pZ](.+)[\s\pZ]', 1),
               regexp_replace(date_text, '\([^()]*\)', '', 'g')
           ]), '[\s\pZ]+', ' ', 'g')) AS text
    FROM typed_documents WHERE date_text IS NOT NULL AND match_date IS NULL
), readings AS (
    SELECT id, text_no,
           CASE WHEN text ~ '\d\d? [A-Za-z]+ \d{4}' THEN 'day_first'
                WHEN text ~ '[A-Za-z]+ \d\d?, \d{4}' THEN 'month_first'
                WHEN text ~ '\d{4}-\d\d?-\d\d?( \d\d:\d\d:\d\d)?' THEN 'iso'
                WHEN text ~ '\d\d?/\d\d?/\d{4}' THEN 'slashed' END AS spelling,
           try_strptime(
               if(spelling = 'iso', split_part(text, ' ', 1), text),
               ['%d %b %Y', '%d %B %Y', '%b %d, %Y', '%B %d, %Y', '%Y-%m-%d', '%m/%d/%Y']
           )::DATE AS recovered
    FROM texts
), reread AS (
    FROM typed_documents
    LEFT JOIN (
        SELECT DISTINCT ON (id) id, spelling, recovered
        FROM readings WHERE spelling IS NOT NULL AND year(recovered) > 0 ORDER BY text_no
    ) USING (id)
    WHERE model = 'LEAGUE'
), blocked AS (
    SELECT id_file FROM reread
    WHERE malformed AND (recovered IS NULL OR season IS NULL
                         OR (ht IS NOT NULL AND half_score_home IS NULL)
                         OR (ft IS NOT NULL AND final_score_home IS NULL))
    UNION
    SELECT id_file
    FROM (SELECT id_file, season, coalesce(match_date, recovered) AS d, home_team, away_team FROM reread)
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY id_file, season, d, home_team, away_team HAVING count(*) > 1
)
SELECT id, id_file, date_text, recovered AS match_date, spelling,
       accepted AS accepted_before, id_file NOT IN (FROM blocked) AS accepted_after
FROM reread JOIN batch_audit USING (model, id_file)
WHERE id IN (SELECT id FROM texts)
