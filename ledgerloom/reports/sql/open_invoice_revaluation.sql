WITH known AS (FROM ${invoices_by_day} WHERE dt <= DATE '2024-04-30'),
rates AS (
    SELECT DISTINCT ON (currency) currency, dt AS rate_dt, list(fx_rate ORDER BY fx_rate)[(count(*) + 1) // 2] AS rate
    FROM known
    WHERE fx_rate > 0 AND regexp_full_match(currency, '[A-Z]{3}')
    GROUP BY currency, dt
    HAVING count(*) >= 5
    ORDER BY currency, dt DESC
),
outstanding AS (
    SELECT currency, count(*) AS invoice_rows, count(amount) FILTER (fx_rate > 0) AS valued_rows,
        coalesce(sum(amount) FILTER (fx_rate > 0), 0)::DECIMAL(18, 2) AS amount,
        round(coalesce(sum(amount_usd) FILTER (fx_rate > 0), 0), 2)::DECIMAL(18, 2) AS booked_usd
    FROM known
    WHERE status IN ('open', 'pending', 'processing')
    GROUP BY currency
)
SELECT * EXCLUDE (valued_rows), round(amount::DECIMAL(28, 2) * rate, 2)::DECIMAL(18, 2) AS revalued_usd,
    (revalued_usd - booked_usd)::DECIMAL(18, 2) AS gain_usd,
    invoice_rows - if(rate IS NULL, 0, valued_rows) AS unrevalued_rows
FROM outstanding
LEFT JOIN rates USING (currency)
