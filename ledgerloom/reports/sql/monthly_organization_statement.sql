SELECT organization_id, date_trunc('month', dt)::DATE AS month,
    count(*)::INT AS days,
    first(coalesce(previous_balance_usd, 0) ORDER BY dt) AS opening_usd,
    sum(paid_usd)::DECIMAL(18, 2) AS paid_usd,
    sum(refunded_usd)::DECIMAL(18, 2) AS refunded_usd,
    last(balance_usd ORDER BY dt) AS closing_usd
FROM ${daily_balances}
GROUP BY ALL
