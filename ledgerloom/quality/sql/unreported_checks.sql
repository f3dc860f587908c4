WITH owed AS (
    SELECT r.*, n.unique_id, n.tags, if(json_valid(document), document, NULL) AS valid_document
    FROM run_results AS r
    JOIN check_nodes AS n ON starts_with(r.task_id, 'test.') AND depends_on[1] = 'model.' || r.task_id[6:]
    WHERE list_unique(depends_on) = 1 AND list_count(depends_on) = len(depends_on)
),
reported AS (
    SELECT *,
        [one FOR one IN json_extract(valid_document, '$.results[*]') IF (one ->> 'unique_id') = unique_id][1] AS item
    FROM owed
),
duties AS (
    SELECT result_id, unique_id, dag_id, task_id, run_id, started_at,
        try_cast(if(json_type(item, 'failures') LIKE '%BIGINT', item ->> 'failures', NULL) AS BIGINT) AS failures,
        CASE
            WHEN coalesce(document, '') = '' THEN 'no_document'
            WHEN json_type(valid_document, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'unreadable'
            WHEN item IS NULL THEN 'absent'
            WHEN coalesce(failures, -1) < 0 THEN 'no_count'
        END AS reason,
        coalesce(list_contains(tags, 'slack_test'), false) AS alerting
    FROM reported
)
SELECT * EXCLUDE (failures),
    last_value(if(reason IS NULL, started_at, NULL) IGNORE NULLS) OVER earlier AS last_verdict_at,
    last_value(if(reason IS NULL, failures, NULL) IGNORE NULLS) OVER earlier AS last_failures
FROM duties
WINDOW earlier AS (PARTITION BY dag_id, task_id, unique_id ORDER BY started_at, result_id)
QUALIFY reason IS NOT NULL
