WITH bookings AS (
    SELECT DISTINCT ON (invoice_id, status) *
    FROM ${distinct_invoice_updates}
    WHERE NOT is_deleted AND organization_id IS NOT NULL AND status IN ('paid', 'refunded')
    ORDER BY invoice_id, status, updated_at, update_id
),
amounts AS (
    SELECT organization_id, updated_at::DATE AS dt, status,
        round(coalesce(sum(if(status = 'paid', amount_usd, -amount_usd)), 0), 2) AS signed
    FROM bookings
    GROUP BY ALL
),
balances AS (
    SELECT DISTINCT organization_id, dt,
        sum(signed) OVER history AS balance,
        sum(signed) OVER (history RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS previous
    FROM amounts
    WINDOW history AS (PARTITION BY organization_id ORDER BY dt)
)
SELECT organization_id, dt, balance::DECIMAL(18, 2) AS balance_usd, previous::DECIMAL(18, 2) AS previous_balance_usd,
    (0.01 * (
        (20000 * abs(balance) + 100 * abs(previous))::HUGEINT // nullif(200 * abs(previous), 0)::HUGEINT
    ))::DECIMAL(18, 2) AS ratio
FROM balances
WHERE ratio > 1.5
