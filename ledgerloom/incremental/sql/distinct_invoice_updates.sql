-- Each invoice update once, with its exact USD value.
SELECT DISTINCT *, (amount::DECIMAL(22, 2) * fx_rate)::DECIMAL(23, 8) AS amount_usd FROM invoice_updates
