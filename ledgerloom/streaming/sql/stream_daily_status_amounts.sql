SELECT organization_id, dt, status, count(*) AS invoice_rows,
    round(coalesce(sum(amount_usd), 0), 2)::DECIMAL(18, 2) AS amount_usd
FROM ${invoices_by_day}
WHERE organization_id IS NOT NULL
GROUP BY ALL
