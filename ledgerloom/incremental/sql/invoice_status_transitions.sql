WITH stays AS (
    SELECT *
    FROM ${distinct_invoice_updates}
    WHERE NOT is_deleted AND status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY invoice_id ORDER BY updated_at, update_id)
),
moves AS (
    SELECT invoice_id, status AS from_status, lead(status) OVER history AS to_status,
        (epoch_us(lead(updated_at) OVER history) - epoch_us(updated_at)) / 3.6e9 AS hours
    FROM stays
    WINDOW history AS (PARTITION BY invoice_id ORDER BY updated_at, update_id)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT invoice_id) AS invoices,
    avg(hours) AS mean_hours, max(hours) AS max_hours
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
