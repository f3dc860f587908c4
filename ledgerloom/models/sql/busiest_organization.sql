-- Of the organizations that have days, the one with most invoice rows.
SELECT organization_id
FROM ${parsed_organizations} AS o
WHERE organization_id IS NOT NULL AND created_day <= DATE '2024-04-30'
ORDER BY (SELECT count(*) FROM invoices AS i WHERE i.organization_id = o.organization_id) DESC, organization_id
LIMIT 1
