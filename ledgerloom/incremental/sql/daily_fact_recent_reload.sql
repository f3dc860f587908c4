SELECT * EXCLUDE (previous_balance_usd), dt >= DATE '2024-04-27' AS reloaded FROM ${daily_balances}
