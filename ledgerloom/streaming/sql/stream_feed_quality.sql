SELECT received_at::DATE AS received_day,
    count(*) AS deliveries,
    count(DISTINCT update_id) AS updates,
    count(DISTINCT update_id) FILTER (received_at > updated_at + INTERVAL 96 HOURS) AS late,
    count(DISTINCT update_id) FILTER (parent_invoice_id IS NULL) AS missing_parent,
    count(DISTINCT update_id) FILTER (amount IS NULL OR fx_rate IS NULL) AS missing_money,
    count(DISTINCT update_id) FILTER (coalesce(status, '') NOT IN (
        'cancelled', 'credited', 'failed', 'open', 'paid', 'pending', 'processing', 'refunded', 'skipped'
    )) AS unknown_status
FROM invoice_updates
GROUP BY ALL
