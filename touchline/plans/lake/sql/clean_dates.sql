-- uses: typed_cells
SELECT date_text AS cell, count(*) AS n_cells, match_date
FROM typed_cells
WHERE origin = 'lake' AND date_text IS NOT NULL
GROUP BY ALL
