SELECT organization_id, status, count(*) AS invoices,
    round(coalesce(sum(amount_usd), 0), 2)::DECIMAL(18, 2) AS amount_usd
FROM (
    SELECT DISTINCT ON (invoice_id) * FROM ${distinct_invoice_updates}
    ORDER BY invoice_id, updated_at DESC, update_id DESC
)
WHERE NOT is_deleted
GROUP BY ALL
