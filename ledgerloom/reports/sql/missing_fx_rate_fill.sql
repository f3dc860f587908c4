WITH dated AS ${invoices_by_day},
rates AS (
    SELECT currency, dt AS rate_dt, quantile_disc(fx_rate, 0.5) AS filled_rate FROM dated WHERE fx_rate > 0 GROUP BY ALL
)
SELECT invoice_id, i.currency, dt, rate_dt, filled_rate,
    (amount::DECIMAL(22, 2) * filled_rate)::DECIMAL(23, 8) AS amount_usd
FROM (SELECT * FROM dated WHERE fx_rate IS NULL) AS i
ASOF LEFT JOIN rates AS r ON r.currency = i.currency AND r.rate_dt <= i.dt
