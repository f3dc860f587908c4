-- How many rows each model has.
SELECT 'd_organizations' AS model, count(*) AS row_count FROM organizations
UNION ALL SELECT 's_invoice_dates_mapping', count(*) FROM (SELECT DISTINCT parent_invoice_id FROM invoices)
UNION ALL SELECT 'f_organizations_daily', count(*)
FROM (SELECT DISTINCT dt, organization_id FROM ${calendar} LEFT JOIN ${parsed_organizations} ON created_day <= dt)
