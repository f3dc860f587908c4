SELECT organization_id, dt, ratio,
    (row_number() OVER (
        PARTITION BY organization_id, dt ORDER BY abs(amount_usd) DESC, invoice_id NULLS LAST, status, amount_usd
    ))::INT AS position,
    invoice_id, status, amount_usd
FROM ${daily_balances}
JOIN ${invoices_by_day} USING (organization_id, dt)
WHERE ratio > 1.5 AND status IN ('paid', 'refunded') AND amount_usd IS NOT NULL
QUALIFY position <= 3
