SELECT threshold, count(dt) AS alert_days, count(DISTINCT organization_id) AS organizations, count(DISTINCT dt)
    AS calendar_days
FROM (SELECT unnest([1.1, 1.25, 1.5, 2, 3, 5, 10])::DECIMAL(4, 2) AS threshold)
LEFT JOIN ${daily_balances} ON ratio > threshold
GROUP BY ALL
