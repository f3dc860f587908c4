-- The moves that get an anomaly score.
SELECT organization_id, dt, (dt - min(dt) OVER (PARTITION BY organization_id))::INT AS age_days,
    coalesce(previous_balance_usd, 0) AS previous_balance_usd,
    (paid_usd - refunded_usd)::DECIMAL(18, 2) AS move_usd,
    ratio
FROM ${daily_balances}
QUALIFY move_usd <> 0
