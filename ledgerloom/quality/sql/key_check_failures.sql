WITH keys AS (
    SELECT 'organizations' AS table_name, organization_id AS key_value FROM organizations
    UNION ALL SELECT 'invoices', invoice_id FROM invoices
    UNION ALL SELECT 'map_invoice_dates', parent_invoice_id FROM map_invoice_dates
)
SELECT table_name, 'not_null' AS check_name, key_value, count(*) AS row_count
FROM keys WHERE key_value IS NULL GROUP BY ALL
UNION ALL
SELECT table_name, 'unique', key_value, count(*)
FROM keys WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
