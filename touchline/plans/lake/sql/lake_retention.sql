-- uses: accepted_documents
WITH needed AS (
    FROM accepted_documents
    WINDOW later AS (
        PARTITION BY model, season, match_date, home_team, away_team, team
        ORDER BY load_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    QUALIFY NOT complete
        OR count(*) OVER later = 0
        OR (half_score_home IS NOT NULL AND count(half_score_home) OVER later = 0)
        OR (final_score_home IS NOT NULL AND count(final_score_home) OVER later = 0)
        OR (profit IS NOT NULL AND count(profit) OVER later = 0)
        OR (investment IS NOT NULL AND count(investment) OVER later = 0)
)
SELECT model, id_file, loaded_at, n_documents, coalesce(n, 0) AS n_needed,
       CASE WHEN NOT accepted THEN 'refused' WHEN n > 0 THEN 'needed' ELSE 'superseded' END
           AS status
FROM batch_audit
LEFT JOIN (SELECT model, id_file, count(*) AS n FROM needed GROUP BY ALL) USING (model, id_file)
