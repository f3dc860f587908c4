WITH RECURSIVE billed AS (
    SELECT DISTINCT organization_id, parent_invoice_id FROM invoices WHERE organization_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.organization_id AS one, b.organization_id AS other
    FROM billed AS a JOIN billed AS b USING (parent_invoice_id)
),
reachable AS (
    SELECT organization_id, organization_id AS reached FROM billed
    UNION
    SELECT organization_id, other FROM reachable JOIN links ON one = reached
),
members AS (SELECT organization_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL),
payments AS (
    SELECT group_id, round(coalesce(sum(amount_usd) FILTER (status = 'paid'), 0), 2)::DECIMAL(18, 2) AS group_paid_usd
    FROM members JOIN ${valued_invoices} USING (organization_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN payments USING (group_id)
