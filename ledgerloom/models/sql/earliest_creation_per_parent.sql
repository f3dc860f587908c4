SELECT parent_invoice_id, created_date_ts FROM ${parent_origins}
