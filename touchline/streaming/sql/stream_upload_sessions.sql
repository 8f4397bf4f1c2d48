WITH pauses AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (
                  PARTITION BY workbook ORDER BY received_at) AS pause
    FROM (SELECT DISTINCT row_id, received_at, workbook, sheet FROM sheet_rows)
), sessions AS (
    SELECT *, count(*) FILTER (pause > 30 * 60 * 1000000) OVER (
                  PARTITION BY workbook ORDER BY received_at) AS session
    FROM pauses
)
SELECT workbook, min(received_at) AS first_received, max(received_at) AS last_received,
       count(*) AS n_rows, count(DISTINCT sheet) AS n_sheets
FROM sessions
GROUP BY workbook, session
