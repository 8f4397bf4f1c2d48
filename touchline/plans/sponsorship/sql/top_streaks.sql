-- uses: best_investment, season_years
SELECT team, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year)::INT AS n_years,
       count(*) AS n_picks,
       round((sum(net_profit) * 1000)::HUGEINT // count(net_profit) * 0.001, 2) AS mean_net_profit
FROM (
    SELECT *, year - dense_rank() OVER (PARTITION BY team ORDER BY year) AS run
    FROM best_investment JOIN season_years USING (season)
    WHERE season_rank <= 4 AND year IS NOT NULL
)
GROUP BY team, run
