WITH paid AS (
    SELECT *, payment_amount::DECIMAL(22, 2) * fx_rate_payment AS payment_usd, payment_usd - amount_usd AS difference
    FROM ${valued_invoices}
    WHERE status = 'paid'
)
SELECT currency, payment_currency, count(*) AS invoice_rows, count(difference) AS compared_rows,
    round(coalesce(sum(amount_usd) FILTER (difference IS NOT NULL), 0), 2)::DECIMAL(18, 2) AS invoiced_usd,
    round(coalesce(sum(payment_usd) FILTER (difference IS NOT NULL), 0), 2)::DECIMAL(18, 2) AS settled_usd,
    (settled_usd - invoiced_usd)::DECIMAL(18, 2) AS gap_usd,
    count(*) FILTER (100 * abs(difference) > abs(amount_usd)) AS mismatched_rows
FROM paid
GROUP BY currency, payment_currency
