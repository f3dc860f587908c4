SELECT organization_id, parent_invoice_id, currency, amount, count(*) AS row_count,
    count(DISTINCT invoice_id) AS invoice_ids
FROM invoices
GROUP BY ALL
HAVING count(*) > 1
