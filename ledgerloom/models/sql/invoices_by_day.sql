-- The invoices that have a day.
SELECT * RENAME (random_date AS dt) FROM ${dated_invoices} WHERE random_date IS NOT NULL
