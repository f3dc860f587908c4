SELECT organization_id,
    min(dt) AS first_dt,
    last(balance_usd ORDER BY dt) AS balance_usd,
    max(balance_usd) AS peak_balance_usd,
    first(dt ORDER BY balance_usd DESC, dt) AS peak_dt,
    count(*) FILTER (balance_usd < 0) AS negative_days,
    max(dt) FILTER (paid_usd <> refunded_usd) AS last_change_dt
FROM ${daily_balances}
GROUP BY ALL
