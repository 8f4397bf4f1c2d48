-- uses: feed_matches
SELECT season, match_date, home_team, away_team, announced_at, reported_at,
       if(reported_at IS NULL, 'missing', 'late') AS status
FROM feed_matches
WHERE announced_at IS NOT NULL
  AND epoch_us(match_date + 3) < (SELECT epoch_us(max(received_at)) FROM sheet_rows)
  AND (reported_at IS NULL OR epoch_us(reported_at) > epoch_us(match_date + 3))
