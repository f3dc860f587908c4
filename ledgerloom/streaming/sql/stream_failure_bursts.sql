WITH failures AS (
    SELECT *,
        updated_at > lag(updated_at) OVER (PARTITION BY organization_id ORDER BY updated_at) + INTERVAL 30 MINUTES
            AS is_new
    FROM ${distinct_invoice_updates}
    WHERE NOT is_deleted AND status = 'failed' AND organization_id IS NOT NULL
)
SELECT organization_id, min(updated_at) AS first_at, max(updated_at) AS last_at,
    count(*) AS failures, count(DISTINCT invoice_id) AS invoices,
    round(coalesce(sum(amount_usd), 0), 2)::DECIMAL(18, 2) AS failed_usd
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY organization_id ORDER BY updated_at) AS burst FROM failures)
GROUP BY organization_id, burst
HAVING count(*) >= 3
