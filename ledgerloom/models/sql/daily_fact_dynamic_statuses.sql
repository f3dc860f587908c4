WITH statuses AS (
    SELECT status, regexp_full_match(status, '[a-z0-9_]+') AS usable
    FROM (SELECT status FROM invoices WHERE status IS NOT NULL UNION VALUES ('paid'), ('refunded'))
),
cells AS (
    SELECT status, round(sum(amount_usd), 2) AS amount
    FROM ${invoices_by_day} AS i
    JOIN ${parsed_organizations} AS o ON o.organization_id = i.organization_id AND o.created_day <= i.dt
    WHERE dt BETWEEN DATE '2019-01-14' AND DATE '2024-04-30'
    GROUP BY status, i.organization_id, dt
)
SELECT status, usable,
    if(usable, row_number() OVER (PARTITION BY usable ORDER BY status), NULL)::INT AS position,
    if(usable, 'daily_' || status || '_amount_usd', NULL) AS daily_column,
    (SELECT count(*) FROM invoices AS i WHERE i.status = s.status) AS invoice_rows,
    if(usable, (SELECT coalesce(sum(amount), 0) FROM cells AS c WHERE c.status = s.status), NULL)::DECIMAL(18, 2)
        AS column_total_usd
FROM statuses AS s
