WITH dimension AS ${parsed_organizations}
SELECT 'not_null_organization_id' AS check_name, organization_id AS key_value, NULL::DATE AS dt,
    NULL::BIGINT AS row_count, NULL::DECIMAL(18, 2) AS ratio
FROM dimension WHERE organization_id IS NULL
UNION ALL
SELECT 'unique_organization_id', organization_id, NULL, count(*), NULL
FROM dimension WHERE organization_id IS NOT NULL GROUP BY organization_id HAVING count(*) > 1
UNION ALL
SELECT 'first_payment_after_creation', organization_id, first_payment_date, NULL, NULL
FROM dimension WHERE first_payment_date < created_day
UNION ALL
SELECT DISTINCT 'not_null_parent_invoice_id', parent_invoice_id, NULL, NULL, NULL
FROM invoices WHERE parent_invoice_id IS NULL
UNION ALL
SELECT 'check_daily_ratio_above_50pct', organization_id, dt, NULL, ratio FROM ${daily_balances} WHERE ratio > 1.5
