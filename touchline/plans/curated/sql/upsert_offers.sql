-- uses: newest_documents
SELECT s.id AS stored_id, team,
       coalesce(d.profit, s.profit) AS profit, coalesce(d.investment, s.investment) AS investment,
       CASE WHEN s.id IS NULL THEN 'inserted'
            WHEN [coalesce(d.profit, s.profit), coalesce(d.investment, s.investment)]
                 IS DISTINCT FROM [s.profit, s.investment] THEN 'updated'
            ELSE 'unchanged' END AS action
FROM team_offers s
FULL JOIN (FROM newest_documents WHERE model = 'INVEST' AND accepted) d USING (team)
