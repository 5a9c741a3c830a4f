WITH texts AS (
  SELECT is_item, id, md5(text) AS text_key, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (
    SELECT true AS is_item, item_id::VARCHAR AS id, text FROM benchmark
    UNION
    SELECT false, NULL, text FROM documents)
),
-- Every word with the nine after it, or as many as are left.
runs AS (
  SELECT *, list(word) OVER (
    PARTITION BY is_item, id, text_key ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
  ) AS run
  FROM (
    SELECT is_item, id, text_key, unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM texts)
),
windows AS (
  SELECT DISTINCT id AS item, run FROM runs WHERE is_item AND (len(run) = 10 OR start = 1)
),
hits AS (
  SELECT text_key, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    string_agg(DISTINCT item, ',' ORDER BY item) AS items
  FROM (
    SELECT text_key, item, unnest(range(start, start + len(run))) AS place
    FROM (
      SELECT text_key, start, run[:size] AS run
      FROM runs, (SELECT DISTINCT len(run) AS size FROM windows)
      WHERE NOT is_item)
    JOIN windows USING (run))
  GROUP BY text_key
)
SELECT doc_id, coalesce(len(words), 0) AS n_words, coalesce(n_hit, 0) AS n_hit,
  coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
  hits.text_key IS NOT NULL AS contaminated
FROM documents
LEFT JOIN texts ON NOT is_item AND texts.text_key = md5(text)
LEFT JOIN hits ON hits.text_key = md5(text)
