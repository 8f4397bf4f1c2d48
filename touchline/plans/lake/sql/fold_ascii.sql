-- Team cells folded to ASCII. DuckDB has no NFKD, so of the compatibility characters this knows
-- only the no-break space and the ligatures fi and fl.
SELECT cell, count(*) AS n_cells,
       regexp_replace(
           strip_accents(
               replace(replace(replace(cell, chr(160), ' '), chr(64257), 'fi'), chr(64258), 'fl')),
           '[^\x00-\x7F]', '', 'g') AS folded
FROM (SELECT unnest([team_1, team_2]) AS cell FROM sheet_rows)
WHERE cell IS NOT NULL
GROUP BY cell
