-- Every cell of the invoices as text, with its column's name and position.
SELECT invoice_id,
    unnest(range(13)) AS position,
    unnest([
        'invoice_id', 'parent_invoice_id', 'transaction_id', 'organization_id', 'type', 'status', 'currency',
        'payment_currency', 'payment_method', 'amount', 'payment_amount', 'fx_rate', 'fx_rate_payment'
    ]) AS column_name,
    unnest([
        invoice_id::TEXT, parent_invoice_id::TEXT, transaction_id::TEXT, organization_id::TEXT, type, status, currency,
        payment_currency, payment_method, amount::TEXT, payment_amount::TEXT, fx_rate::TEXT, fx_rate_payment::TEXT
    ]) AS cell
FROM invoices
