-- The year of each season label; null unless it starts with four digits.
SELECT DISTINCT season, try_cast(regexp_extract(season, '^[0-9]{4}') AS INT) AS year
FROM league_matches
