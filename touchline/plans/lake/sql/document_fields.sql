-- The raw cells of each lake document.
SELECT id, model,
       document ->> 'season' AS season,
       document ->> 'Date' AS date_text,
       document ->> 'Team 1' AS team_1,
       document ->> 'Team 2' AS team_2,
       document ->> 'HT' AS ht,
       document ->> 'FT' AS ft,
       document ->> 'Team' AS team_text,
       document ->> 'Investment required' AS investment_text,
       document ->> 'Profit per goal' AS profit_text
FROM (SELECT id, model, if(json_valid(document), document, NULL) AS document FROM lake_docs)
