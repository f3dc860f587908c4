-- Every invoice with its exact USD value.
SELECT *, (amount::DECIMAL(22, 2) * fx_rate)::DECIMAL(23, 8) AS amount_usd FROM invoices
