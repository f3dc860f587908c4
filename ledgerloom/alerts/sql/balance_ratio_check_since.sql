SELECT organization_id, dt, balance_usd, previous_balance_usd, ratio
FROM ${daily_balances}
WHERE ratio > 1.5 AND dt >= DATE '2024-04-01'
