WITH chosen AS (
    SELECT DISTINCT ON (organization_id) *
    FROM ${parsed_organizations}
    WHERE organization_id IS NOT NULL
    ORDER BY organization_id, created_date_ts NULLS LAST, first_payment_date NULLS LAST
),
currencies AS (
    SELECT DISTINCT ON (organization_id) organization_id, currency AS main_currency
    FROM (SELECT organization_id, currency, count(*) AS uses FROM invoices WHERE currency IS NOT NULL GROUP BY ALL)
    ORDER BY organization_id, uses DESC, currency
)
SELECT o.organization_id, created_day, (first_payment_date - created_day)::INT AS days_to_first_payment,
    count(i.organization_id) AS invoice_rows,
    count(DISTINCT parent_invoice_id) AS parents,
    round(coalesce(sum(amount_usd) FILTER (status = 'paid'), 0), 2)::DECIMAL(18, 2) AS paid_usd,
    round(coalesce(sum(amount_usd) FILTER (status = 'refunded'), 0), 2)::DECIMAL(18, 2) AS refunded_usd,
    main_currency
FROM chosen AS o
LEFT JOIN currencies AS c ON c.organization_id = o.organization_id
LEFT JOIN ${valued_invoices} AS i ON i.organization_id = o.organization_id
GROUP BY ALL
