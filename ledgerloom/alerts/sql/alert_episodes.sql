WITH alerts AS (SELECT * FROM ${daily_balances} WHERE ratio > 1.5),
starts AS (
    SELECT organization_id, dt AS first_dt
    FROM alerts AS a
    WHERE NOT EXISTS (FROM alerts AS b WHERE b.organization_id = a.organization_id AND a.dt - b.dt BETWEEN 1 AND 7)
)
SELECT a.organization_id, first_dt, max(dt) AS last_dt, count(*) AS alert_days, max(ratio) AS max_ratio,
    first(previous_balance_usd ORDER BY dt) AS opening_balance_usd,
    last(balance_usd ORDER BY dt) AS closing_balance_usd
FROM alerts AS a
ASOF JOIN starts AS s ON s.organization_id = a.organization_id AND s.first_dt <= a.dt
GROUP BY ALL
