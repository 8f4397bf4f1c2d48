-- uses: season_standings
SELECT request_id, label,
       CASE WHEN coalesce(label, '') = '' THEN 'blank'
            WHEN regexp_matches(label, '[/\\\p{Cc}]') OR length(label) > 31 THEN 'refused'
            WHEN teams IS NULL THEN 'empty'
            ELSE 'exported' END AS status,
       CASE status WHEN 'exported' THEN teams WHEN 'empty' THEN 0 END AS n_rows,
       CASE status WHEN 'exported' THEN points WHEN 'empty' THEN 0 END AS points_total
FROM (SELECT request_id, trim(season, E' \t\r\n') AS label FROM season_requests)
LEFT JOIN (
    SELECT season AS label, count(*) AS teams, sum(total_points)::BIGINT AS points
    FROM season_standings GROUP BY season
) USING (label)
