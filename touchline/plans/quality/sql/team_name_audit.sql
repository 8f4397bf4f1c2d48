-- uses: fold_ascii, null_tokens
WITH pairs AS (
    SELECT trim(split_part(nfc_normalize(
               replace(replace(replace(cell, chr(160), ' '), chr(64257), 'fi'), chr(64258), 'fl')
           ), '(', 1), ' ') AS spelling,
           trim(regexp_extract_all(folded, '([\w\s]+)\s\(\d*\)', 1)[1], ' ') AS team,
           sum(f.n_cells)::BIGINT AS n_cells
    FROM fold_ascii f
    WHERE cell NOT IN (FROM null_tokens)
    GROUP BY ALL
)
SELECT *, nullif(count(team) OVER (PARTITION BY team), 0) AS n_spellings,
       CASE WHEN team IS NULL THEN 'lost'
            WHEN n_spellings > 1 THEN 'merged'
            WHEN team = spelling THEN 'same'
            WHEN length(team) < length(spelling) THEN 'cut'
            ELSE 'folded' END AS effect
FROM pairs
