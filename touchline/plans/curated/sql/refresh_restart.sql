-- uses: refreshed_tables
WITH once AS (
    SELECT stage, entity, stored_id,
           if(entity = 'offer', team IS NULL,
              match_date IS NULL OR home_team IS NULL OR away_team IS NULL) AS null_key,
           list_sum([half_score_home, half_score_away, final_score_home, final_score_away,
                     profit, investment]) AS value
    FROM (SELECT 'stopped' AS stage, * FROM stored_tables
          UNION ALL BY NAME
          SELECT unnest(['restarted', 'repeated']) AS stage, * FROM refreshed_tables)
), seen AS (
    FROM once
    UNION ALL
    FROM once WHERE stage = 'repeated' AND stored_id IS NULL AND null_key
)
SELECT stage, entity, count(null_key) AS n_rows, count(null_key) AS n_ids,
       count(*) FILTER (null_key) AS null_key_rows,
       coalesce(sum(value), 0)::DECIMAL(38, 2) AS value_total
FROM (SELECT stage, unnest(['match', 'offer']) AS entity
      FROM (SELECT unnest(['stopped', 'restarted', 'repeated']) AS stage))
LEFT JOIN seen USING (stage, entity)
GROUP BY ALL
