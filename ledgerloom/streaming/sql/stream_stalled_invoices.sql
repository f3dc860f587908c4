SELECT update_id, invoice_id, organization_id, status, updated_at AS stalled_since,
    lead(updated_at) OVER (PARTITION BY invoice_id ORDER BY updated_at, update_id) AS resumed_at
FROM ${distinct_invoice_updates}
QUALIFY NOT is_deleted AND status IN ('pending', 'processing')
    AND coalesce(resumed_at, max(updated_at) OVER ()) > updated_at + INTERVAL 168 HOURS
