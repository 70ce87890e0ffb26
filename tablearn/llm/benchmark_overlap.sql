WITH texts AS MATERIALIZED (
    SELECT is_item, doc_id, item_id, row_number() OVER () AS row_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, text FROM documents
          UNION ALL BY NAME SELECT true AS is_item, item_id, text FROM benchmark)
), words AS (
    SELECT is_item, item_id, row_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
), windows AS (
    SELECT item_id, run, len(run) AS size
    FROM runs WHERE is_item AND len(run) = least(n_words, 10)
), hits AS (
    SELECT row_id, item_id, unnest(range(place, place + windows.size)) AS place
    FROM (SELECT row_id, place, run[:size] AS run
          FROM runs, (SELECT DISTINCT size FROM windows) WHERE NOT is_item)
    JOIN windows USING (run)
), found AS (
    SELECT row_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       found.row_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN found ON found.row_id = texts.row_id
WHERE NOT is_item
