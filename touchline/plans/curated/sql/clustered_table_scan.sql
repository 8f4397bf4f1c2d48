-- uses: match_outcome
SELECT 'season' AS lookup, * FROM match_outcome WHERE season = '2023-24'
UNION ALL
SELECT 'dates', * FROM match_outcome WHERE match_date BETWEEN '2019-01-01' AND '2019-03-31'
