-- The parents that the frozen mapping lacks.
SELECT DISTINCT parent_invoice_id
FROM invoices
ANTI JOIN map_invoice_dates USING (parent_invoice_id)
WHERE parent_invoice_id IS NOT NULL
