-- Every line with its 13 fields as text and its outcome.
WITH split AS (
    SELECT *,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){13}') AS well_formed,
        [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM invoice_file_lines
)
SELECT file_name, line_no, fields,
    CASE
        WHEN line IN ('', 'INVOICE_ID,PARENT_INVOICE_ID,TRANSACTION_ID,ORGANIZATION_ID,TYPE,STATUS,CURRENCY,'
            || 'PAYMENT_CURRENCY,PAYMENT_METHOD,AMOUNT,PAYMENT_AMOUNT,FX_RATE,FX_RATE_PAYMENT') THEN 'skipped'
        WHEN well_formed AND NOT list_contains(
            [x IS NULL OR (regexp_full_match(x, '-?\d+') AND try_cast(x AS BIGINT) IS NOT NULL) FOR x IN fields[1:4]]
            || [x IS NULL OR regexp_full_match(x, '-?0*\d{1,10}(\.\d{1,2}0*)?') FOR x IN fields[10:11]]
            || [x IS NULL OR regexp_full_match(x, '-?0*\d{1,4}(\.\d{1,6}0*)?') FOR x IN fields[12:13]],
            false
        ) THEN 'loaded'
        ELSE 'rejected'
    END AS outcome
FROM split
