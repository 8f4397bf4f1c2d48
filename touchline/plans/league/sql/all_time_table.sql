-- uses: season_rank
SELECT team, row_number() OVER (ORDER BY sum(r.total_points) DESC, team) AS position,
       count(*) AS n_seasons,
       count(*) FILTER (season_rank = 1) AS titles,
       count(*) FILTER (season_rank <= 4) AS top4_finishes,
       count(*) FILTER (season_rank <= 7) AS top7_finishes,
       sum(r.total_points)::BIGINT AS total_points, min(season_rank) AS best_rank
FROM season_rank r
GROUP BY team
