-- The ratios of the days on which a nonzero balance moved.
SELECT ratio FROM ${daily_balances} WHERE previous_balance_usd NOT IN (0, balance_usd)
