WITH RECURSIVE links AS (
    SELECT invoice_id, min(parent_invoice_id) FILTER (parent_invoice_id <> invoice_id) AS parent
    FROM invoices
    WHERE invoice_id IS NOT NULL
    GROUP BY ALL
),
walks AS (
    SELECT invoice_id, invoice_id AS reached, [invoice_id] AS path FROM links
    UNION ALL
    SELECT w.invoice_id, l.parent, list_append(w.path, l.parent)
    FROM walks AS w
    JOIN links AS l ON l.invoice_id = w.reached
    WHERE NOT list_contains(w.path, l.parent)
),
ended AS (SELECT * FROM walks WHERE reached NOT IN (SELECT invoice_id FROM links WHERE parent IS NOT NULL))
SELECT invoice_id, reached AS root_id, (len(path) - 1)::INT AS depth, reached IS NULL AS cyclic
FROM links
LEFT JOIN ended USING (invoice_id)
