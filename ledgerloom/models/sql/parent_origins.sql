-- Each parent, null included, with its invoice rows and its organizations' earliest creation.
SELECT parent_invoice_id, min(created_date_ts) AS created_date_ts, count(*) AS invoice_rows
FROM invoices
LEFT JOIN (
    SELECT organization_id, min(created_date_ts) AS created_date_ts FROM ${parsed_organizations} GROUP BY ALL
) USING (organization_id)
GROUP BY ALL
