SELECT file_name,
    count(*) FILTER (outcome = 'loaded') AS loaded_lines,
    count(*) FILTER (outcome = 'rejected') AS rejected_lines,
    count(*) FILTER (outcome = 'skipped') AS skipped_lines,
    round(coalesce(sum(amount::DECIMAL(22, 2) * fx_rate), 0), 2)::DECIMAL(18, 2) AS amount_usd
FROM ${parsed_invoice_lines}
LEFT JOIN ${invoice_files_load} USING (file_name, line_no)
GROUP BY ALL
