-- The task alerts without their message, whose wording is free.
SELECT result_id, unique_id, dag_id, task_id, run_id, started_at, ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds, log_url, failures, compiled_code
FROM ${result_items}
WHERE failures > 0 AND unique_id IN (SELECT unique_id FROM check_nodes WHERE list_contains(tags, 'slack_test'))
