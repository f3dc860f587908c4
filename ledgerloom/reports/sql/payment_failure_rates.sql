SELECT
    nullif(translate(trim(payment_method, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
        AS payment_method,
    nullif(translate(trim(currency, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS currency,
    count(*) AS attempts,
    count(*) FILTER (status = 'failed') AS failures,
    avg((status = 'failed')::INT) AS failure_rate,
    round(coalesce(sum(amount_usd) FILTER (status = 'failed'), 0), 2)::DECIMAL(18, 2) AS failed_usd
FROM ${valued_invoices}
WHERE status IN ('paid', 'failed')
GROUP BY 1, 2
