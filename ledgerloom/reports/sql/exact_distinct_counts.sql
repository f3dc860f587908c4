-- The true counts behind the estimates per month, per year and overall.
SELECT level, period, count(*) AS invoice_rows, count(DISTINCT invoice_id) AS invoices,
    count(DISTINCT parent_invoice_id) AS parents, count(DISTINCT organization_id) AS organizations
FROM ${invoices_by_day},
    (VALUES ('month', date_trunc('month', dt)::DATE), ('year', date_trunc('year', dt)::DATE), ('total', NULL))
        AS levels (level, period)
GROUP BY ALL
