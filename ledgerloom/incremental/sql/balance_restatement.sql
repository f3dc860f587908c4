WITH updated AS ${invoice_upsert},
sides AS (
    SELECT 'before' AS side, * FROM ${invoices_by_day}
    UNION ALL BY NAME
    SELECT 'after' AS side, * FROM (WITH invoices AS (FROM updated) FROM ${invoices_by_day})
),
amounts AS (
    SELECT organization_id, dt, side, status, round(sum(if(status = 'paid', amount_usd, -amount_usd)), 2) AS signed
    FROM sides
    WHERE organization_id IS NOT NULL AND status IN ('paid', 'refunded')
    GROUP BY ALL
),
nets AS (
    SELECT organization_id, dt,
        coalesce(sum(signed) FILTER (side = 'before'), 0)::DECIMAL(18, 2) AS before_usd,
        coalesce(sum(signed) FILTER (side = 'after'), 0)::DECIMAL(18, 2) AS after_usd
    FROM amounts
    GROUP BY ALL
)
SELECT *, (after_usd - before_usd)::DECIMAL(18, 2) AS change_usd,
    (sum(change_usd) OVER (PARTITION BY organization_id ORDER BY dt))::DECIMAL(18, 2) AS cumulative_change_usd
FROM nets
WHERE before_usd <> after_usd
