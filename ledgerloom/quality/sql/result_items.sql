-- The first item for each check in each valid result document.
WITH items AS (
    SELECT * EXCLUDE (document, results), unnest(results) AS item, generate_subscripts(results, 1) AS position
    FROM (SELECT *, json_extract(if(json_valid(document), document, NULL), '$.results[*]') AS results FROM run_results)
)
SELECT * EXCLUDE (item, position),
    item ->> 'unique_id' AS unique_id,
    try_cast(if(json_type(item, 'failures') LIKE '%BIGINT', item ->> 'failures', NULL) AS BIGINT) AS failures,
    item ->> 'compiled_code' AS compiled_code
FROM items
WHERE unique_id IS NOT NULL
QUALIFY position = min(position) OVER (PARTITION BY result_id, unique_id)
