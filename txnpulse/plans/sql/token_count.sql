WITH msgs AS (
  SELECT value FROM text_feed WHERE value IS NOT NULL
), toks AS (
  SELECT CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
  FROM msgs
)
SELECT token, count(*) AS occurrences FROM (SELECT unnest(tokens) AS token FROM toks) GROUP BY token
