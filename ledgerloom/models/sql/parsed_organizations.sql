-- Every organization row with its creation time and day, where the text names a real one.
SELECT *,
    CASE WHEN regexp_full_match(created_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?Z') AND created_date >= '0001'
        THEN try_strptime(created_date, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) END AS created_date_ts,
    created_date_ts::DATE AS created_day
FROM organizations
