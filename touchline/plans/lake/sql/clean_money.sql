-- uses: document_fields
SELECT cell, count(*) AS n_cells,
       CASE WHEN regexp_full_match(bare, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
            THEN try_cast(round(try_cast(bare AS DECIMAL(38, 15)), 2) AS DECIMAL(18, 2))
       END AS amount
FROM (SELECT unnest([profit_text, investment_text]) AS cell, translate(cell, '$,', '') AS bare
      FROM document_fields WHERE model = 'INVEST')
WHERE cell IS NOT NULL
GROUP BY ALL
