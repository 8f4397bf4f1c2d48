-- uses: investment_returns
SELECT DISTINCT ON (season) * EXCLUDE (rn, total_score, profit)
FROM investment_returns
WHERE season_rank <= 7
ORDER BY rn
