-- Failing runs with the same number of passes before them form one incident, which the next pass ends.
WITH runs AS (
    SELECT *,
        count(*) FILTER (failures <= 0) OVER (
            PARTITION BY dag_id, unique_id ORDER BY started_at, result_id ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW
        ) AS earlier_passes
    FROM ${result_items}
)
SELECT dag_id, unique_id, count(*) FILTER (failures > 0) AS failed_runs, max(failures) AS max_failures,
    min(started_at) FILTER (failures > 0) AS first_failed_at, min(started_at) FILTER (failures <= 0) AS recovered_at
FROM runs
GROUP BY dag_id, unique_id, earlier_passes
HAVING failed_runs > 0
