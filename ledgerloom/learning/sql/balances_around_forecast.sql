-- Each organization's balance at the forecast's cutoff and at its horizon.
SELECT organization_id,
    min(balance_usd) FILTER (dt = DATE '2024-03-31') AS cutoff_balance_usd,
    min(balance_usd) FILTER (dt = DATE '2024-04-30') AS actual_balance_usd
FROM ${daily_balances}
GROUP BY ALL
HAVING cutoff_balance_usd IS NOT NULL
