-- A day's amount is part of the total on that day and on every later one.
WITH statuses AS (
    SELECT status FROM invoices WHERE regexp_full_match(status, '[a-z0-9_]+') UNION VALUES ('paid'), ('refunded')
),
cells AS (
    SELECT status, round(sum(amount_usd), 2) AS amount, DATE '2024-04-30' - dt AS later_days
    FROM ${invoices_by_day} AS i
    JOIN ${parsed_organizations} AS o ON o.organization_id = i.organization_id AND o.created_day <= i.dt
    WHERE dt BETWEEN DATE '2019-01-14' AND DATE '2024-04-30'
    GROUP BY status, i.organization_id, dt
),
sums AS (
    SELECT status, [sum(amount), sum(amount * (later_days + 1)), sum(amount * later_days)] AS by_kind
    FROM statuses LEFT JOIN cells USING (status)
    GROUP BY status
)
SELECT status,
    unnest(['daily_', 'total_', 'total_previous_']) || status || '_amount_usd' AS column_name,
    unnest([coalesce(total, 0) FOR total IN by_kind])::DECIMAL(28, 2) AS column_sum,
    (SELECT count(*) FROM ${balance_ratio_check}) AS ratio_failures
FROM sums
