WITH dimension AS ${parsed_organizations},
mapping AS ${parent_origins},
fact AS ${organizations_daily_build},
counts (check_name, model, failures) AS (
    SELECT 'not_null_organization_id', 'd_organizations', count(*) FROM dimension WHERE organization_id IS NULL
    UNION ALL
    SELECT 'unique_organization_id', 'd_organizations', count(organization_id)
    FROM (SELECT organization_id FROM dimension GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'first_payment_after_creation', 'd_organizations', count(*) FROM dimension
    WHERE first_payment_date < created_day
    UNION ALL
    SELECT 'not_null_parent_invoice_id', 's_invoice_dates_mapping', count(*) FROM mapping
    WHERE parent_invoice_id IS NULL
    UNION ALL
    SELECT 'unique_parent_invoice_id', 's_invoice_dates_mapping', count(parent_invoice_id)
    FROM (SELECT parent_invoice_id FROM mapping GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'unique_organization_day', 'f_organizations_daily', count(*)
    FROM (SELECT organization_id, dt FROM fact GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'check_daily_ratio_above_50pct', 'f_organizations_daily', count(*)
    FROM fact WHERE total_simplified_balance_day_on_day_ratio > 1.5
)
SELECT *, failures = 0 AS passed, check_name = 'check_daily_ratio_above_50pct' AS alerts FROM counts
