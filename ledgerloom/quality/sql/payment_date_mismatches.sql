SELECT organization_id,
    CASE
        WHEN first_payment_date IS NULL AND last_payment_date IS NULL THEN if(paid_rows > 0, 'paid_without_dates', NULL)
        WHEN first_payment_date IS NULL OR last_payment_date IS NULL THEN 'one_date_missing'
        WHEN last_payment_date < first_payment_date THEN 'last_before_first'
        WHEN paid_rows = 0 THEN 'dates_without_payment'
    END AS issue,
    first_payment_date, last_payment_date, paid_rows
FROM organizations AS o,
    (SELECT count(*) AS paid_rows FROM invoices AS i WHERE i.organization_id = o.organization_id AND status = 'paid')
WHERE organization_id IS NOT NULL AND issue IS NOT NULL
