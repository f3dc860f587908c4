-- The probability that a model without inputs would give.
SELECT avg((status = 'failed')::INT) AS share
FROM ${invoices_by_day}
WHERE status IN ('paid', 'failed') AND dt < DATE '2024-01-01'
