-- uses: match_sides
-- DuckDB has no NFKD, so of the compatibility characters this knows only the ligatures fi and fl.
WITH names AS (
    SELECT team, team IN (SELECT team FROM match_sides) AS plays,
           lower(regexp_replace(
               strip_accents(replace(replace(team, chr(64257), 'fi'), chr(64258), 'fl')),
               '[^A-Za-z0-9]', '', 'g')) AS plain
    FROM (SELECT team FROM match_sides UNION SELECT team FROM team_offers)
), candidates AS (
    SELECT o.id, o.team AS offer_team, t.team, levenshtein(n.plain, t.plain) AS distance
    FROM team_offers o
    JOIN names n ON n.team = o.team AND NOT n.plays
    LEFT JOIN (FROM names WHERE plays AND plain <> '') t
        ON n.plain <> '' AND levenshtein(n.plain, t.plain) <= 2
)
SELECT id AS offer_id, offer_team, first(team ORDER BY c.distance, team) AS suggested_team,
       min(c.distance)::INT AS distance, count(team) AS n_candidates
FROM candidates c
GROUP BY id, offer_team
