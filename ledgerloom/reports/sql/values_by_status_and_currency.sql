-- All the values whose quantiles are estimated.
SELECT status, currency, list(round(amount_usd, 2)) AS amounts_usd
FROM ${valued_invoices}
WHERE amount_usd IS NOT NULL
GROUP BY ALL
