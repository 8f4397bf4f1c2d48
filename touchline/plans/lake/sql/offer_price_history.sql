-- uses: accepted_documents
WITH states AS (
    SELECT DISTINCT team, loaded_at,
           arg_max(profit, load_no) OVER so_far AS profit,
           arg_max(investment, load_no) OVER so_far AS investment
    FROM accepted_documents
    WHERE team IS NOT NULL
    WINDOW so_far AS (PARTITION BY team ORDER BY loaded_at)
), changes AS (
    FROM states
    QUALIFY [profit, investment] IS DISTINCT FROM
            lag([profit, investment]) OVER (PARTITION BY team ORDER BY loaded_at)
)
SELECT team, row_number() OVER in_time::INT AS version_no, profit, investment,
       loaded_at AS valid_from, lead(loaded_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY team ORDER BY loaded_at)
