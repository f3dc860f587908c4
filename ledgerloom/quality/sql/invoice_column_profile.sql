WITH counted AS (
    SELECT column_name, cell, count(*) AS n FROM ${invoice_cells} GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
    min(if(column_type = 'VARCHAR', NULL, cell)::DECIMAL(25, 6)) AS min_number,
    max(if(column_type = 'VARCHAR', NULL, cell)::DECIMAL(25, 6)) AS max_number,
    max(if(column_type = 'VARCHAR', length(cell), NULL))::INT AS max_length
FROM (DESCRIBE invoices)
LEFT JOIN counted USING (column_name)
GROUP BY ALL
