WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS MATERIALIZED (
    SELECT item_id, words[start:start + 12] AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS start
          FROM texts WHERE doc_id IS NULL AND len(words) > 0)
), holders AS MATERIALIZED (
    SELECT doc_id, words, windows.item_id, phrase
    FROM (SELECT *, array_to_string(words, ' ') AS line FROM texts WHERE doc_id IS NOT NULL)
    JOIN (SELECT *, array_to_string(phrase, ' ') AS part FROM windows) windows
      ON contains(line, part)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + len(phrase))) AS word
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM holders)
    WHERE words[start:start + len(phrase) - 1] = phrase
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
           AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
