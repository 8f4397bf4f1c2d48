-- uses: investment_returns
SELECT * EXCLUDE (rn, total_score, profit)
FROM investment_returns
WHERE rn = 1 AND season_rank <= 7
