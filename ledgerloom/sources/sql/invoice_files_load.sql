SELECT file_name, line_no,
    fields[1]::BIGINT AS invoice_id,
    fields[2]::BIGINT AS parent_invoice_id,
    fields[3]::BIGINT AS transaction_id,
    fields[4]::BIGINT AS organization_id,
    fields[5] AS type,
    fields[6] AS status,
    fields[7] AS currency,
    fields[8] AS payment_currency,
    fields[9] AS payment_method,
    fields[10]::DECIMAL(12, 2) AS amount,
    fields[11]::DECIMAL(12, 2) AS payment_amount,
    fields[12]::DECIMAL(10, 6) AS fx_rate,
    fields[13]::DECIMAL(10, 6) AS fx_rate_payment
FROM ${parsed_invoice_lines}
WHERE outcome = 'loaded'
