-- The payments that the failure model scores, without their probability.
SELECT invoice_id, dt, status = 'failed' AS failed
FROM ${invoices_by_day}
WHERE status IN ('paid', 'failed') AND dt >= DATE '2024-01-01'
