SELECT organization_id, dt, ratio AS total_simplified_balance_day_on_day_ratio FROM ${daily_balances} WHERE ratio > 1.5
