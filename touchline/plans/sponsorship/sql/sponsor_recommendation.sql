-- uses: recent_form, top_streaks
SELECT team,
       row_number() OVER (
           ORDER BY streak_years DESC, streak_mean_profit DESC NULLS LAST, recent_picks DESC,
                    recent_best_profit DESC NULLS LAST, team) AS position,
       * EXCLUDE (team)
FROM (
    SELECT team, coalesce(s.n_years, 0) AS streak_years, s.mean_net_profit AS streak_mean_profit,
           r.seasons_picked AS recent_picks, r.best_net_profit AS recent_best_profit
    FROM recent_form r
    LEFT JOIN (FROM top_streaks WHERE last_year = (SELECT max(year) FROM season_years)) s
        USING (team)
)
