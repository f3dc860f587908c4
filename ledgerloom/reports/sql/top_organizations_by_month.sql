WITH payers AS (
    SELECT date_trunc('month', dt)::DATE AS month, organization_id,
        round(sum(amount_usd), 2)::DECIMAL(18, 2) AS paid_usd
    FROM ${invoices_by_day}
    WHERE status = 'paid' AND organization_id IS NOT NULL
    GROUP BY ALL
    HAVING paid_usd > 0
)
SELECT month, (row_number() OVER ranking)::INT AS position, organization_id, paid_usd,
    paid_usd::DOUBLE / sum(paid_usd) OVER (PARTITION BY month) AS share,
    (sum(paid_usd) OVER ranking)::DOUBLE / sum(paid_usd) OVER (PARTITION BY month) AS cumulative_share
FROM payers
WINDOW ranking AS (PARTITION BY month ORDER BY paid_usd DESC, organization_id)
QUALIFY position <= 10
