-- uses: typed_cells
SELECT cell, count(*) AS n_cells, home, away
FROM (SELECT unnest([ht, ft]) AS cell,
             unnest([half_score_home, final_score_home]) AS home,
             unnest([half_score_away, final_score_away]) AS away
      FROM typed_cells WHERE origin = 'lake')
WHERE cell IS NOT NULL
GROUP BY ALL
