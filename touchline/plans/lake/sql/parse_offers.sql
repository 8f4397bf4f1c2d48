-- uses: document_fields, clean_money
SELECT id, trim(team_text, ' ') AS team, p.amount AS profit, i.amount AS investment,
       (p.cell IS NOT NULL AND p.amount IS NULL)
           OR (i.cell IS NOT NULL AND i.amount IS NULL) AS malformed
FROM document_fields
LEFT JOIN clean_money p ON p.cell = profit_text
LEFT JOIN clean_money i ON i.cell = investment_text
WHERE model = 'INVEST'
