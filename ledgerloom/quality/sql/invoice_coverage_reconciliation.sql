WITH listed AS ${parsed_organizations},
linked AS (
    SELECT i.*, m.parent_invoice_id AS mapped_parent, m.random_date,
        (SELECT count(*) FROM listed AS o WHERE o.organization_id = i.organization_id) AS listings,
        (SELECT count(created_day) FROM listed AS o WHERE o.organization_id = i.organization_id) AS creations,
        (SELECT count(*) FROM listed AS o WHERE o.organization_id = i.organization_id AND created_day <= m.random_date)
            AS copies
    FROM ${valued_invoices} AS i
    LEFT JOIN map_invoice_dates AS m ON m.parent_invoice_id = i.parent_invoice_id
)
SELECT
    CASE
        WHEN parent_invoice_id IS NULL THEN 'no_parent'
        WHEN mapped_parent IS NULL THEN 'unmapped_parent'
        WHEN random_date IS NULL THEN 'no_date'
        WHEN listings = 0 THEN 'unknown_organization'
        WHEN creations = 0 THEN 'no_creation_date'
        WHEN random_date NOT BETWEEN DATE '2019-01-14' AND DATE '2024-04-30' THEN 'outside_period'
        WHEN copies = 0 THEN 'before_creation'
        WHEN copies > 1 THEN 'multiplied'
        ELSE 'counted'
    END AS outcome,
    status,
    count(*) AS invoice_rows,
    count(*) - count(amount_usd) AS unvalued_rows,
    round(coalesce(sum(amount_usd), 0), 2)::DECIMAL(18, 2) AS amount_usd
FROM linked
GROUP BY ALL
