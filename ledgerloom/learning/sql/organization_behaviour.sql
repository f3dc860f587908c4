-- The figures that organizations are segmented by.
SELECT organization_id, count(*) AS invoice_rows,
    round(coalesce(sum(amount_usd) FILTER (status = 'paid'), 0), 2)::DECIMAL(18, 2) AS paid_usd,
    count(*) FILTER (status = 'failed') / count(*) AS failed_share,
    count(*) FILTER (status = 'refunded') / count(*) AS refunded_share
FROM ${valued_invoices}
WHERE organization_id IS NOT NULL
GROUP BY ALL
