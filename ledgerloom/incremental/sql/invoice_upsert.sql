SELECT *, NULL::BIGINT AS last_update_id FROM invoices ANTI JOIN invoice_updates USING (invoice_id)
UNION ALL
SELECT * EXCLUDE (update_id, updated_at, received_at, is_deleted), update_id
FROM (SELECT DISTINCT ON (invoice_id) * FROM invoice_updates ORDER BY invoice_id, updated_at DESC, update_id DESC)
WHERE NOT is_deleted
