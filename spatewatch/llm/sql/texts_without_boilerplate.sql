WITH lines AS (
  SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
  FROM (
    SELECT md5(text) AS text_key, source,
      unnest(string_split(text, chr(10))) AS line,
      generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents
    WHERE text <> '')
),
boilerplate AS (
  SELECT content, true AS shared
  FROM (SELECT DISTINCT content, source FROM lines WHERE content <> '')
  GROUP BY content
  HAVING count(*) >= 10
),
cleaned AS (
  SELECT text_key, count(*) AS n_lines, count(shared) AS n_removed,
    coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (shared IS NULL), '') AS text
  FROM (SELECT DISTINCT text_key, place, line, content FROM lines)
  LEFT JOIN boilerplate USING (content)
  GROUP BY text_key
)
SELECT doc_id, coalesce(cleaned.text, documents.text) AS text,
  coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents
LEFT JOIN cleaned ON text_key = md5(documents.text)
