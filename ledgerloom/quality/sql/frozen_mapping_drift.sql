WITH compared AS (
    SELECT coalesce(p.parent_invoice_id, m.parent_invoice_id) AS parent_invoice_id,
        CASE
            WHEN m.parent_invoice_id IS NULL THEN 'missing'
            WHEN p.parent_invoice_id IS NULL THEN 'obsolete'
            WHEN random_date IS NULL AND created_date_ts IS NOT NULL THEN 'undated'
            WHEN random_date IS NOT NULL AND created_date_ts IS NULL THEN 'unfounded'
            WHEN random_date - created_date_ts::DATE NOT BETWEEN 2 AND 101 THEN 'out_of_range'
        END AS issue,
        created_date_ts::DATE AS base_day,
        random_date,
        coalesce(invoice_rows, 0) AS invoice_rows
    FROM ${parent_origins} AS p
    FULL JOIN map_invoice_dates AS m ON m.parent_invoice_id = p.parent_invoice_id
)
SELECT * FROM compared WHERE parent_invoice_id IS NOT NULL AND issue IS NOT NULL
