WITH cells AS (
    SELECT row_id, column_name,
        CASE WHEN column_name = 'created_date' THEN 'timestamp' WHEN column_name LIKE '%date' THEN 'date'
            ELSE 'integer' END
            AS declared_type,
        raw_value
    FROM (UNPIVOT organizations_text ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE raw_value)
)
SELECT *
FROM cells
WHERE trim(raw_value, ' ') <> '' AND NOT CASE declared_type
    WHEN 'integer' THEN regexp_full_match(raw_value, ' *[+-]?\d+ *') AND try_cast(raw_value AS BIGINT) IS NOT NULL
    WHEN 'date' THEN regexp_full_match(raw_value, ' *\d{4}-\d\d-\d\d *')
        AND coalesce(year(try_cast(raw_value AS DATE)) > 0, false)
    ELSE regexp_full_match(raw_value, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?Z')
        AND coalesce(year(try_strptime(raw_value, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ'])) > 0, false)
END
