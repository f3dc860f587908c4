SELECT unique_id, date_trunc('week', started_at)::DATE AS week,
    count(*) AS runs,
    count(*) FILTER (failures > 0) AS failed_runs,
    count(*) FILTER (failures IS NULL) AS broken_runs,
    max(failures) AS max_failures,
    max(started_at) FILTER (failures > 0) AS last_failed_at
FROM ${result_items}
GROUP BY ALL
