WITH runs AS (
    SELECT *, dt - (row_number() OVER (PARTITION BY organization_id, balance_usd ORDER BY dt))::INT AS run
    FROM ${daily_balances}
)
SELECT organization_id, min(dt) AS valid_from, max(dt) AS valid_to, balance_usd
FROM runs
GROUP BY organization_id, balance_usd, run
