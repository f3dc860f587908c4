SELECT i.* EXCLUDE (amount_usd), m.random_date, i.amount_usd
FROM ${valued_invoices} AS i
JOIN map_invoice_dates AS m USING (parent_invoice_id)
