WITH columns AS (
    SELECT invoice_id, position, column_name, count(DISTINCT [cell]) > 1 AS differs FROM ${invoice_cells} GROUP BY ALL
),
differences AS (
    SELECT invoice_id,
        coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (differs), '') AS differing_columns
    FROM columns
    GROUP BY ALL
)
SELECT invoice_id, count(*) AS row_count, count(DISTINCT i) AS versions, differing_columns
FROM invoices AS i
JOIN differences USING (invoice_id)
GROUP BY ALL
HAVING count(*) > 1
