FROM team_offers WHERE team IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY team)
