SELECT organization_id, dt, balance_usd, previous_balance_usd,
    CASE
        WHEN sign(balance_usd) * sign(previous_balance_usd) < 0 THEN 'sign_change'
        WHEN abs(balance_usd) > abs(previous_balance_usd) THEN 'growth'
        ELSE 'shrink'
    END AS kind
FROM ${daily_balances}
WHERE previous_balance_usd <> 0 AND abs(balance_usd - previous_balance_usd) > 0.5 * abs(previous_balance_usd)
