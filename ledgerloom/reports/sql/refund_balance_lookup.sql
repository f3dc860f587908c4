SELECT invoice_id, organization_id, dt, amount_usd,
    coalesce(previous_balance_usd, 0) AS prior_balance_usd,
    (amount_usd > prior_balance_usd) IS TRUE AS uncovered
FROM ${invoices_by_day}
JOIN ${daily_balances} USING (organization_id, dt)
WHERE status = 'refunded'
