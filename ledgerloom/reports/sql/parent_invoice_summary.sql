SELECT parent_invoice_id, random_date,
    count(*) AS invoice_rows,
    count(DISTINCT organization_id) AS organizations,
    count(DISTINCT transaction_id) AS transactions,
    coalesce(string_agg(DISTINCT status, ',' ORDER BY status), '') AS statuses,
    round(coalesce(sum(amount_usd), 0), 2)::DECIMAL(18, 2) AS billed_usd,
    round(coalesce(sum(amount_usd) FILTER (status = 'paid'), 0), 2)::DECIMAL(18, 2) AS paid_usd,
    bool_and(status IS NOT DISTINCT FROM 'paid') AS fully_paid
FROM ${valued_invoices}
LEFT JOIN map_invoice_dates USING (parent_invoice_id)
WHERE parent_invoice_id IS NOT NULL
GROUP BY ALL
