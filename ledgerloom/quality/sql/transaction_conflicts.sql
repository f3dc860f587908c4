-- Wrapped in a list, null counts as a value of its own.
SELECT transaction_id, count(*) AS row_count,
    count(DISTINCT (organization_id, payment_currency, payment_method)) AS versions,
    concat_ws(',',
        if(count(DISTINCT [organization_id]) > 1, 'organization_id', NULL),
        if(count(DISTINCT [payment_currency]) > 1, 'payment_currency', NULL),
        if(count(DISTINCT [payment_method]) > 1, 'payment_method', NULL)
    ) AS differing_columns
FROM invoices
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING versions > 1
