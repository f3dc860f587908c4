SELECT dt,
    count(organization_id) AS organizations,
    count(*) FILTER (balance_usd < 0) AS negative_organizations,
    coalesce(sum(paid_usd), 0)::DECIMAL(18, 2) AS paid_usd,
    coalesce(sum(refunded_usd), 0)::DECIMAL(18, 2) AS refunded_usd,
    coalesce(sum(balance_usd), 0)::DECIMAL(18, 2) AS balance_usd
FROM ${calendar}
LEFT JOIN ${daily_balances} USING (dt)
GROUP BY ALL
