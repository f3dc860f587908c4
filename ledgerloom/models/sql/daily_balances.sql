-- One row per organization and day, with its payments, refunds, balance and ratio.
WITH amounts AS (
    SELECT o.organization_id, c.dt,
        round(coalesce(sum(amount_usd) FILTER (status = 'paid'), 0), 2)::DECIMAL(18, 2) AS paid_usd,
        round(coalesce(sum(amount_usd) FILTER (status = 'refunded'), 0), 2)::DECIMAL(18, 2) AS refunded_usd
    FROM ${calendar} AS c
    JOIN ${parsed_organizations} AS o ON o.created_day <= c.dt AND o.organization_id IS NOT NULL
    LEFT JOIN ${invoices_by_day} AS i ON i.organization_id = o.organization_id AND i.dt = c.dt
    GROUP BY ALL
),
balances AS (
    SELECT *,
        sum(paid_usd - refunded_usd) OVER (history ROWS UNBOUNDED PRECEDING) AS balance,
        sum(paid_usd - refunded_usd) OVER (history ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS previous
    FROM amounts
    WINDOW history AS (PARTITION BY organization_id ORDER BY dt)
)
SELECT organization_id, dt, paid_usd, refunded_usd,
    balance::DECIMAL(18, 2) AS balance_usd,
    previous::DECIMAL(18, 2) AS previous_balance_usd,
    -- Whole hundredths by integer division, because dividing decimals would give a double.
    (0.01 * coalesce(
        (20000 * abs(balance) + 100 * abs(previous))::HUGEINT // nullif(200 * abs(previous), 0)::HUGEINT, 0
    ))::DECIMAL(18, 2) AS ratio
FROM balances
