WITH movements AS (
    SELECT *, date_trunc('month', dt)::DATE AS month,
        (SELECT min(legal_entity_country_code) FROM organizations AS o WHERE o.organization_id = i.organization_id)
            AS country_code
    FROM ${invoices_by_day} AS i
    WHERE status IN ('paid', 'refunded')
)
SELECT
    CASE grouping(country_code, month)
        WHEN 0 THEN 'country_month' WHEN 1 THEN 'country' WHEN 2 THEN 'month' ELSE 'total'
    END AS level,
    country_code, month,
    count(*) AS invoice_rows,
    count(DISTINCT organization_id) AS organizations,
    round(coalesce(sum(amount_usd) FILTER (status = 'paid'), 0), 2)::DECIMAL(18, 2) AS paid_usd,
    round(coalesce(sum(amount_usd) FILTER (status = 'refunded'), 0), 2)::DECIMAL(18, 2) AS refunded_usd
FROM movements
GROUP BY CUBE (country_code, month)
