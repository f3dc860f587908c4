SELECT organization_id, dt, balance_usd,
    (sum(paid_usd) OVER (history ROWS 6 PRECEDING))::DECIMAL(18, 2) AS paid_7d_usd,
    (sum(paid_usd) OVER (history ROWS 29 PRECEDING))::DECIMAL(18, 2) AS paid_30d_usd,
    (sum(refunded_usd) OVER (history ROWS 29 PRECEDING))::DECIMAL(18, 2) AS refunded_30d_usd,
    refunded_30d_usd::DOUBLE / nullif(paid_30d_usd, 0) AS refund_share_30d
FROM ${daily_balances}
WINDOW history AS (PARTITION BY organization_id ORDER BY dt)
