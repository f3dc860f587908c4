WITH rated AS (
    SELECT *, date_trunc('month', dt)::DATE AS month,
        quantile_disc(fx_rate, 0.5) FILTER (fx_rate > 0) OVER (PARTITION BY currency, month) AS usual_rate
    FROM ${invoices_by_day}
    WHERE currency IS NOT NULL
)
SELECT invoice_id, currency, month, fx_rate, usual_rate,
    round(amount::DECIMAL(22, 2) * (fx_rate - usual_rate), 2)::DECIMAL(18, 2) AS error_usd
FROM rated
WHERE 5 * abs(fx_rate - usual_rate) > usual_rate
